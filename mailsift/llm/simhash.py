"""SimHash fingerprints of many overlapping windows, and an index of fingerprints by distance.

A window's fingerprint has a bit for each bit of its shingle hashes, set if more than half of the
shingles set it. Eight bits are counted at once in the eight bytes of one number, and running sums
give the counts of any window by one subtraction.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

#: Every fingerprint this near is found; the windows of near copies seldom differ in more bits.
RADIUS = 15
BLOCKS = 4  # of 16 bits

_SPREAD = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], np.uint64)
_GATHER = np.uint64(0x0102040810204080)
_ONES = np.uint64(0x0101010101010101)
#: Larger windows would overflow the byte that counts a bit.
BYTE_WINDOW = 250


class Windows:
    """Fingerprints of the windows over one sequence of shingle hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        octets = hashes.view(np.uint8).reshape(-1, 8)
        self.sums = np.zeros((8, len(hashes) + 1), np.uint64)
        for i in range(8):
            np.cumsum(_SPREAD[octets[:, i]], out=self.sums[i, 1:])

    def fingerprints(self, size: int, step: int = 1) -> np.ndarray:
        """Of the windows that start at 0, step, 2 * step and so on."""
        starts = slice(0, max(0, len(self.hashes) - size + 1), step)
        ends = slice(size, None, step)
        out = np.zeros((len(range(*starts.indices(len(self.hashes) + 1))), 8), np.uint8)
        for i, sums in enumerate(self.sums):
            if size <= BYTE_WINDOW:
                # The top bit of each byte tells whether its count is over half.
                counts = sums[ends] - sums[starts]
                counts += np.uint64(127 - size // 2) * _ONES
                counts >>= np.uint64(7)
                counts &= _ONES
                counts *= _GATHER
                # The gathered bits are the number's top byte.
                out[:, i] = counts.view(np.uint8)[7::8]
            else:
                for bit in range(8):
                    one = (self.hashes >> np.uint64(8 * i + bit)) & np.uint64(1)
                    total = np.concatenate([[0], np.cumsum(one.astype(np.int64))])
                    # The packed form above has its bits in this order too.
                    out[:, i] |= ((total[ends] - total[starts]) > size // 2).astype(np.uint8) << bit
        return out.view(np.uint64).ravel()


class HammingIndex:
    """Finds all fingerprints within ``radius`` bits.

    Of two fingerprints that near, some 16-bit block differs in at most radius / 4 bits, so each
    is listed under all block values that near to its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int = RADIUS):
        self.fingerprints, self.radius = fingerprints, radius
        near = np.array([
            sum(1 << i for i in bits) for n in range(radius // BLOCKS + 1) for bits in combinations(range(16), n)
        ], np.uint16)
        self.tables = []
        for block in fingerprints.view(np.uint16).reshape(-1, BLOCKS).T:
            values = (block[:, None] ^ near).ravel()
            order = np.argsort(values, kind="stable")
            counts = np.bincount(values, minlength=1 << 16).astype(np.int32)
            self.tables.append((order // len(near), counts, np.cumsum(counts) - counts))

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's and a fingerprint's position."""
        found = []
        for block, (listed, counts, starts) in zip(queries.view(np.uint16).reshape(-1, BLOCKS).T, self.tables):
            count = counts[block]
            some = np.flatnonzero(count)
            count = count[some]
            query = np.repeat(some, count)
            first = starts[block[some]] - np.cumsum(count) + count
            item = listed[np.arange(len(query)) + np.repeat(first, count)]
            near = np.bitwise_count(queries[query] ^ self.fingerprints[item]) <= self.radius
            found.append(query[near] * len(self.fingerprints) + item[near])
        pairs = np.unique(np.concatenate(found))
        return pairs // len(self.fingerprints), pairs % len(self.fingerprints)
