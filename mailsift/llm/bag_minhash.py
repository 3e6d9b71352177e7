"""Weighted MinHash signatures (BagMinHash) of word-shingle multisets, in numpy.

A shingle that occurs w times covers the weights (0, w], cut into the intervals (0, 1], (1, 2],
(2, 4], (4, 8] and so on. Each interval runs a Poisson process in time whose points fall on a
random register and a random weight inside the interval; a text takes the points whose weight its
own count covers, and a register keeps the first. Two texts agree on a register with a probability
equal to their weighted Jaccard similarity, and a text needs few points beyond one per shingle.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE = 5
BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS

_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Remembers up to about ``most`` words; workers keep that memory from stage to stage."""

    def __init__(self, most: int = 1 << 16):
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) > self.most:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(words: list[str], known: WordHashes) -> np.ndarray:
    """A hash of every five words in a row; shorter texts are one shingle, none without words."""
    own = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(len(words), SHINGLE)
    if not size:
        return own
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total += own[k:k + len(total)] * _ODD[k]
    return mixed(total)


def signatures(texts: list[np.ndarray], registers: int = REGISTERS) -> np.ndarray:
    """For every text's shingle hashes, the identity of each register's first point."""
    shape = (len(texts), registers)
    first, winner = np.full(shape, np.inf), np.zeros(shape, np.uint64)
    seeds, counts, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i, text in enumerate(texts):
        values, count = np.unique(text, return_counts=True)
        seeds.append(values), counts.append(count), owners.append(np.full(len(values), i))
    seed, count, owner = map(np.concatenate, (seeds, counts, owners))
    # Interval 0 is (0, 1] and interval k is (2^(k-1), 2^k].
    parts = [(seed, count, owner, np.zeros(len(seed), np.int64), np.ones(len(seed)))]
    low, k = 1, 1
    while len(more := np.flatnonzero(count > low)):
        own = mixed(seed[more] + np.array([k], np.uint64) * _ODD[3])
        parts.append((own, count[more], owner[more], np.full(len(more), low), np.full(len(more), float(low))))
        low, k = 2 * low, k + 1
    seed, count, owner, low, rate = map(np.concatenate, zip(*parts))
    time, step = np.zeros(len(seed)), np.zeros(1, np.uint64)
    while len(seed):
        step += 1
        point = mixed(seed + step * _ODD[0])
        time = time - np.log(((point >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / rate
        other = mixed(point ^ _ODD[4])
        weight = low + 1 + ((other >> np.uint64(32)).astype(np.int64) % np.maximum(low, 1))
        slot = owner * registers + ((other & np.uint64(0xFFFFFFFF)) % np.uint64(registers)).astype(np.int64)
        taken = np.flatnonzero(weight <= count)
        flat = first.reshape(-1)
        np.minimum.at(flat, slot[taken], time[taken])
        won = taken[flat[slot[taken]] == time[taken]]
        winner.reshape(-1)[slot[won]] = point[won]
        # Later points of a process matter only while some register is still later than it.
        on = time < first.max(1)[owner]
        seed, count, owner, low, rate, time = (x[on] for x in (seed, count, owner, low, rate, time))
    return winner


def band_keys(winners: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One key per band; texts that agree on a whole band share it."""
    bands = winners.reshape(len(winners), -1, rows)
    keys = np.arange(1, bands.shape[1] + 1, dtype=np.uint64) * _ODD[5]
    for k in range(rows):
        keys = mixed(keys + bands[:, :, k] * _ODD[k % 6])
    return keys.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted multisets."""
    (va, ca), (vb, cb) = (np.unique(x, return_counts=True) for x in (a, b))
    _, i, j = np.intersect1d(va, vb, assume_unique=True, return_indices=True)
    both = np.minimum(ca[i], cb[j]).sum()
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0
