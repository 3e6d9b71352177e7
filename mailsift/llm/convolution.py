"""A small convolutional text classifier in numpy.

A word's vector is the sum of two hashed embeddings, one of the word and one of its first letters,
so that an unseen form of a known word still has a known half. Filters of several widths run over
the words, each keeps its highest answer anywhere in the text, and a linear layer makes the score.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np

BUCKETS = 1 << 16
PAD = BUCKETS  # a row of zeros
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
STEM = 4
#: Words scored at once; longer texts are cut with an overlap, as only the highest answer counts.
BLOCK_WORDS = 1 << 16
#: Texts learnt from at once.
BATCH = 48
#: So many of each label's last texts are kept to be shown again.
RECENT = 500

_WORD = re.compile(r"\w+")


class WordCodes(dict):
    """Maps a word to its two buckets, packed into one number; forgets all when it gets large."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1 << 16:
            self.clear()
        own, stem = crc32(word.encode()), crc32(b"<" + word[:STEM].encode())
        code = self[word] = own % BUCKETS | (stem % BUCKETS) << 16
        return code


def word_codes(text: str, codes: WordCodes) -> np.ndarray:
    words = _WORD.findall(text.lower())
    return np.fromiter(map(codes.__getitem__, words), np.uint32, len(words))


@dataclass
class Classifier:
    vectors: np.ndarray  # bucket x dimension
    filters: list[np.ndarray]  # by width: word x dimension x filter
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0

    @classmethod
    def start(cls, seed: int = 7) -> Classifier:
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.1, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        vectors[PAD] = 0
        filters = [
            rng.normal(0, (w * DIMENSIONS) ** -0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32)
            for w in WIDTHS
        ]
        n = FILTERS * len(WIDTHS)
        return cls(vectors, filters, np.zeros(n, np.float32), rng.normal(0, 0.3, n).astype(np.float32))

    def answers(self, texts: Sequence[np.ndarray]):
        """Word vectors and filter answers of texts laid end to end, and where each text lies."""
        gap = max(WIDTHS) - 1
        sizes = np.array([max(1, len(t)) for t in texts])
        starts = np.concatenate([[0], np.cumsum(sizes + gap)[:-1]])
        own = np.full(sizes.sum() + gap * len(texts), PAD)
        stem = own.copy()
        for text, at in zip(texts, starts):
            own[at:at + len(text)], stem[at:at + len(text)] = text & 0xFFFF, text >> 16
        x = self.vectors[own] + self.vectors[stem]
        heard = np.zeros((len(x), len(self.bias)), np.float32)
        for i, w in enumerate(self.filters):
            for k in range(len(w)):
                heard[:len(x) - k, i * FILTERS:(i + 1) * FILTERS] += x[k:] @ w[k]
        return x, heard, own, stem, starts, sizes

    def highest(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        _, heard, _, _, starts, sizes = self.answers(texts)
        return np.maximum.reduceat(heard, np.stack([starts, starts + sizes], 1).ravel())[::2]

    def logits(self, texts: Iterable[np.ndarray]) -> np.ndarray:
        """One number per text, in blocks of a bounded number of words."""
        texts, gap = list(texts), max(WIDTHS) - 1
        best = np.full((len(texts), len(self.bias)), -np.inf, np.float32)
        block, rows, size = [], [], 0

        def flush():
            np.maximum.at(best, rows, self.highest(block))

        for row, text in enumerate(texts):
            for at in range(0, max(1, len(text)), BLOCK_WORDS):
                part = text[at:at + BLOCK_WORDS + gap]
                if block and size + len(part) > BLOCK_WORDS:
                    flush()
                    block, rows, size = [], [], 0
                block.append(part)
                rows.append(row)
                size += len(part)
        if block:
            flush()
        return np.maximum(best + self.bias, 0) @ self.weights + self.offset

    def strongest(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each text and filter the highest answer, and the buckets of the words that gave it.

        Long texts are gone through in blocks, so memory doesn't follow their length."""
        reach, n = max(WIDTHS), len(self.bias)
        best = np.full((len(texts), n), -np.inf, np.float32)
        words = np.full((2, len(texts), n, reach), PAD)
        for row, text in enumerate(texts):
            for at in range(0, max(1, len(text)), BLOCK_WORDS):
                _, heard, own, stem, _, sizes = self.answers([text[at:at + BLOCK_WORDS + reach - 1]])
                place = heard[:sizes[0]].argmax(0)
                answer = heard[place, np.arange(n)]
                better = answer > best[row]
                best[row, better] = answer[better]
                for half, buckets in enumerate((own, stem)):
                    words[half, row, better] = buckets[place[better, None] + np.arange(reach)]
        return best, words[0], words[1]


@dataclass
class Learner:
    """A classifier in training, with Adagrad's memory of how much each number has moved."""

    model: Classifier
    memory: list[np.ndarray]

    @classmethod
    def start(cls) -> Learner:
        model = Classifier.start()
        return cls(model, [np.full_like(v, 1e-6) for v in cls.numbers(model)])

    @staticmethod
    def numbers(model: Classifier) -> list[np.ndarray]:
        return [model.vectors, *model.filters, model.bias, model.weights]

    def _move(self, which: int, change: np.ndarray, rate: float, at=slice(None)) -> None:
        value, memory = self.numbers(self.model)[which], self.memory[which]
        memory[at] += change**2
        value[at] -= rate * change / np.sqrt(memory[at])

    def step(self, texts: Sequence[np.ndarray], labels: np.ndarray, rate: float = 0.05) -> None:
        """Learn from one batch."""
        model = self.model
        heard, own, stem = model.strongest(texts)
        pooled = heard + model.bias
        active = np.maximum(pooled, 0)
        error = (1 / (1 + np.exp(-(active @ model.weights + model.offset))) - labels) / len(texts)
        down = (error[:, None] * model.weights * (pooled > 0)).astype(np.float32)
        touched, changes, moves = [], [], []
        for i, w in enumerate(model.filters):
            part = slice(i * FILTERS, (i + 1) * FILTERS)
            g, change = down[:, part], np.empty_like(w)
            for k in range(len(w)):
                mine = own[:, part, k], stem[:, part, k]
                change[k] = np.einsum("tf,tfd->df", g, model.vectors[mine[0]] + model.vectors[mine[1]])
                step = (g[:, :, None] * w[k].T).reshape(-1, w.shape[1])
                touched += [m.ravel() for m in mine]
                changes += [step, step]
            moves.append(change)
        rows, back = np.unique(np.concatenate(touched), return_inverse=True)
        total = np.zeros((len(rows), DIMENSIONS), np.float32)
        np.add.at(total, back, np.concatenate(changes))
        total[rows == PAD] = 0
        self._move(0, total, rate, rows)
        for i, change in enumerate([*moves, down.sum(0), (active.T @ error).astype(np.float32)], 1):
            self._move(i, change, rate)
        model.offset -= rate * float(error.sum())

    def learn(self, rows: Iterable[tuple[np.ndarray, int]], steps: int = 0, batch: int = BATCH, seed: int = 7) -> None:
        """Learn from every text once, in batches that hold both labels equally often.

        The rarer label's texts come again for that, chosen among its last ones. After fewer than
        ``steps`` batches, the last texts of both labels make up the rest."""
        rng = np.random.default_rng(seed)
        new, recent = ([], []), (deque(maxlen=RECENT), deque(maxlen=RECENT))

        def flush():
            chosen = []
            for y in (0, 1):
                again = [recent[y][i] for i in rng.integers(len(recent[y]), size=batch // 2 - len(new[y]))] if recent[y] else []
                chosen += [(t, y) for t in new[y] + again]
                recent[y].extend(t for t in new[y] if len(t) <= BLOCK_WORDS)
                new[y].clear()
            if chosen:
                self.step([t for t, _ in chosen], np.array([y for _, y in chosen]))

        done = 0
        for text, label in rows:
            new[label].append(text)
            if len(new[label]) == batch // 2:
                flush()
                done += 1
        flush()
        for _ in range(done + 1, steps):
            flush()

    def share(self, before: Learner) -> list[np.ndarray]:
        """What this learner adds to the mean of several that all started as ``before``.

        Only numbers that moved count, or words that few learners met would hardly be learnt."""
        moved = (self.memory[0] != before.memory[0]).any(1)[:, None].astype(np.float32)
        values, memory = self.numbers(self.model), self.memory
        return [moved, values[0] * moved, memory[0] * moved, np.array([1.0, self.model.offset]), *values[1:], *memory[1:]]

    def mean(self, shares: list[np.ndarray]) -> Learner:
        """The mean of the learners whose ``shares`` were summed up; this one is what they started as."""
        moved, vectors, memory, (n, offset), *rest = shares
        mix = lambda total, old: np.where(moved > 0, total / np.maximum(moved, 1), old).astype(np.float32)
        rest = [(x / n).astype(np.float32) for x in rest]
        values, memories = rest[:len(rest) // 2], rest[len(rest) // 2:]
        model = Classifier(mix(vectors, self.model.vectors), values[:-2], *values[-2:], float(offset / n))
        return Learner(model, [mix(memory, self.memory[0]), *memories])
