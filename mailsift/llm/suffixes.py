"""Hashes of substrings and a suffix sort that compares by them, in numpy.

Prefix hashes give the hash of any substring in one step, so a binary search over the length finds
how far two suffixes agree, and a mergesort with that comparison needs few steps per suffix.
"""

from __future__ import annotations

import numpy as np

from mailsift.llm.bag_minhash import mixed

REPEAT = 100  # bytes of the strings that are removed where they repeat
GRAM = 32
#: Grams of a window; the one with the lowest hash is the window's anchor.
SPAN = REPEAT - GRAM + 1

_BASE = 0x9E3779B97F4A7C15
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class SubstringHashes:
    def __init__(self, text: np.ndarray):
        self.text = text
        weighted = _BYTES[text] * _powers(_BASE, len(text))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)])
        # The base is odd and so can be undone: equal strings hash alike wherever they stand.
        self.undo = _powers(pow(_BASE, -1, 1 << 64), len(text) + 1)

    def of(self, start, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.undo[start]

    def common(self, a: np.ndarray, b: np.ndarray, most: int = REPEAT) -> np.ndarray:
        """How many bytes two suffixes share at their start, up to ``most``."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), most)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.of(a, middle) == self.of(b, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def anchored_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last starts of the windows that share an anchor, its hash and place, in order.

    Equal windows have equal anchors at equal places, wherever they stand.
    """
    none = np.empty(0, np.int64)
    if len(text) < REPEAT:
        return none, none, none, none
    hashes = SubstringHashes(np.frombuffer(text, np.uint8))
    grams = mixed(hashes.of(np.arange(len(text) - GRAM + 1), GRAM))
    low = grams & ~np.uint64(0xFFFFFFFF) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= SPAN:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[:len(low) - (SPAN - width)], low[SPAN - width:]) if width < SPAN else low
    at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return first, np.concatenate([first[1:], [len(at)]]) - 1, grams[at[first]].view(np.int64), at[first]


def suffix_sort(hashes: SubstringHashes, suffixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The order of suffixes by their first bytes within each group; ``group`` is ascending."""
    order = np.arange(len(suffixes))
    start = np.searchsorted(group, group, "left")
    end = np.searchsorted(group, group, "right")
    width = 1
    while len(active := np.flatnonzero(end - start > width)):
        s, e = start[active], end[active]
        block = (active - s) // width
        other = s + (block ^ 1) * width
        low, high = np.minimum(other, e), np.minimum(other + width, e)
        first, left = low.copy(), block % 2 == 0
        own = suffixes[order[active]]
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            a, b = own[open_], suffixes[order[middle]]
            shared = hashes.common(a, b)
            whole = shared == REPEAT
            step = np.where(whole, 0, shared)
            x, y = hashes.text[a + step], hashes.text[b + step]
            # Equal suffixes keep their order: those of the left block come first.
            before = np.where(whole, ~left[open_], y < x)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        place = s + block // 2 * 2 * width + (active - s) % width + (low - first)
        moved = order.copy()
        moved[place] = order[active]
        order, width = moved, 2 * width
    return order


def repeated_windows(texts: list[bytes], ids: np.ndarray, starts: np.ndarray, group: np.ndarray, offsets: np.ndarray):
    """Which windows of the texts also start earlier in another text of their group.

    ``ids`` and ``starts`` say where each text begins, ``group`` is ascending, and ``offsets``
    holds the anchor's place in each text: only windows with their anchor at one place can match.
    Returns the text and place of each such window.
    """
    sizes = np.array([len(t) - REPEAT + 1 for t in texts])
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    text = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    align = place - offsets[text]
    by = np.lexsort((align, group[text]))
    text, place, align = text[by], place[by], align[by]
    new = np.concatenate([[True], (np.diff(group[text]) != 0) | (np.diff(align) != 0)])
    hashes = SubstringHashes(np.frombuffer(b"".join(texts), np.uint8))
    suffixes, part = begins[text] + place, np.cumsum(new)
    order = suffix_sort(hashes, suffixes, part)
    suffixes, part, text, place = suffixes[order], part[order], text[order], place[order]
    same = np.flatnonzero((part[1:] == part[:-1]) & (hashes.common(suffixes[1:], suffixes[:-1]) == REPEAT))
    # Hashes may collide; the bytes decide.
    reach = np.arange(REPEAT)
    for at in range(0, len(same), 1 << 16):
        some = same[at:at + (1 << 16)]
        equal = (hashes.text[suffixes[some][:, None] + reach] == hashes.text[suffixes[some + 1][:, None] + reach]).all(1)
        same[at:at + (1 << 16)] = np.where(equal, some, -1)
    joined = np.zeros(len(part), bool)
    joined[same[same >= 0] + 1] = True
    alike = np.cumsum(~joined)
    rank = np.empty(len(part), np.int64)
    rank[np.lexsort((starts[text] + place, ids[text]))] = np.arange(len(part))
    first = np.minimum.reduceat(rank, np.flatnonzero(~joined)) if len(part) else rank
    later = rank > first[alike - 1]
    return text[later], place[later]
