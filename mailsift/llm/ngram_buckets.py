"""Hashed runs of one to three words, computed for many texts at once in numpy.

A run's hash is the CRC-32 of its words joined by a space. It follows from the words' own hashes, as
CRC-32 is linear: the hash of a joined string is that of its first part, moved on by the length of the
second, xor that of the second. So no run is ever built as a string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np

from mailsift.llm.columns import parts

BUCKETS = 10_000
LONGEST_RUN = 3

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def _moved(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Hashes moved on by the distance of ``table``, which has a row for each of their four bytes."""
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


def _tables() -> list[np.ndarray]:
    """Tables that move hashes on by 1, 2, 4, 8 and so on bytes."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(8):
        values = values >> np.uint32(1) ^ np.where(values & 1, np.uint32(0xEDB88320), np.uint32(0))
    tables = [values]
    for _ in range(31):
        tables.append(_moved(tables[-1], tables[-1]))
    return tables


_BY_POWER = _tables()
#: The same for all distances below 32, as one table for each.
_SHORT = np.zeros((4, 32, 256), np.uint32)
for _n in range(32):
    _SHORT[:, _n] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _k in range(5):
        if _n >> _k & 1:
            _SHORT[:, _n] = _moved(_BY_POWER[_k], _SHORT[:, _n])


def move(sums: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """CRC-32 values moved on, each by its own number of bytes."""
    low = distance & 31
    out = np.zeros_like(sums)
    for k in range(4):
        out ^= _SHORT[k, low, sums >> np.uint32(8 * k) & np.uint32(255)]
    power = 5
    while len(far := np.flatnonzero(distance >> power)):
        odd = far[(distance[far] >> power & 1) == 1]
        out[odd] = _moved(_BY_POWER[power], out[odd])
        power += 1
    return out


def runs(texts: list[bytes]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Words per UTF-8 text, then buckets and owning texts of its runs, for each length of run."""
    sums, sizes, counts = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        for part in parts(text, _GAP):
            words = _WORD.findall(part.lower())
            sums.append(np.fromiter(map(crc32, words), np.uint32, len(words)))
            sizes.append(np.fromiter(map(len, words), np.int64, len(words)))
            counts[row] += len(words)
    return counts, _joined(np.concatenate(sums), np.concatenate(sizes), np.repeat(np.arange(len(texts)), counts))


def _joined(words: np.ndarray, sizes: np.ndarray, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield (words % BUCKETS).astype(np.int64), owner
    spaced = move(np.full(len(words), crc32(b" "), np.uint32), sizes) ^ words
    run = words
    for more in range(1, LONGEST_RUN):
        run = move(run[:-1], sizes[more:] + 1) ^ spaced[more:]
        whole = owner[more:] == owner[:len(owner) - more]
        yield (run[whole] % BUCKETS).astype(np.int64), owner[more:][whole]
