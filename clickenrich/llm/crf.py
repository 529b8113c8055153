"""A linear-chain conditional random field over word shapes, in numpy."""

from __future__ import annotations

import re

import numpy as np

_RUNS = re.compile(r"[a-z]+|[A-Z]+|[0-9]+|[^\x00-\x7f]+")


def shape(word: str) -> str:
    """The word with letters reduced to one per run and digits to zeros."""
    return _RUNS.sub(lambda m: "0" * len(m[0]) if "0" <= m[0][0] <= "9" else "A" if "A" <= m[0][0] <= "Z" else "a", word)


def features(shaped: str) -> list[str]:
    bare = shaped.strip(".,;:!?#*$%&|<>\"'")
    return [f"shape {shaped}", f"bare {bare}", f"digits {shaped.count('0')}", f"marks {re.sub('[aA0]', '', bare)}",
            f"first {bare[:1]}"]


class ShapeIds(dict):
    """word -> id of its shape; ids are dealt as shapes appear."""

    def __init__(self):
        super().__init__()
        self.shapes: dict[str, int] = {"": 0}  # 0 stands outside of a line

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        found = self[word] = self.shapes.setdefault(shape(word), len(self.shapes))
        return found


class Lines:
    """Lines of words side by side, longest first: step t of all lines that
    have one is a slice, so lines advance together."""

    def __init__(self, lines: list[list[int]]):
        length = np.fromiter(map(len, lines), np.int64, len(lines))
        self.order = np.argsort(-length, kind="stable")
        self.length = length[self.order]
        self.steps = int(self.length[0]) if len(lines) else 0
        self.active = np.searchsorted(-self.length, -np.arange(self.steps), side="left") if self.steps else []
        self.first = np.concatenate([[0], np.cumsum(self.active)]).astype(np.int64)  # of each step
        flat = np.fromiter((w for line in lines for w in line), np.int64, int(length.sum()))
        start = (np.cumsum(length) - length)[self.order]
        self.ids = np.concatenate([flat[start[:n] + t] for t, n in enumerate(self.active)] or [flat])

    def step(self, t: int) -> slice:
        return slice(self.first[t], self.first[t + 1])

    def neighbours(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words before and after each word, 0 at the ends."""
        before, after = np.zeros_like(self.ids), np.zeros_like(self.ids)
        for t in range(1, self.steps):
            n = self.active[t]
            before[self.step(t)] = self.ids[self.first[t - 1]:self.first[t - 1] + n]
            after[self.first[t - 1]:self.first[t - 1] + n] = self.ids[self.step(t)]
        return before, after


class ChainModel:
    """Weights of the features of a word and its two neighbours per label, and
    of label pairs."""

    def __init__(self, labels: int):
        self.labels = labels
        self.names: dict[str, int] = {}
        self.weights = np.zeros((3, 0, labels))
        self.pairs = np.zeros((labels, labels))

    def _rows(self, shapes: list[str]) -> np.ndarray:
        """Shape x feature numbers; unknown features get the last, empty row."""
        return np.array([[self.names.get(f, len(self.names)) for f in features(s)] for s in shapes])

    def emissions(self, shapes: list[str]) -> np.ndarray:
        """Position (word, before, after) x shape x label."""
        padded = np.concatenate([self.weights, np.zeros((3, 1, self.labels))], axis=1)
        return padded[:, self._rows(shapes)].sum(axis=2)

    def fit(self, lines: list[list[str]], tags: list[list[int]], rounds: int = 60, rate: float = 0.2,
            decay: float = 1e-3) -> ChainModel:
        """Maximum likelihood by Adam over all lines at once."""
        ids = ShapeIds()
        data = Lines([[ids[w] for w in line] for line in lines])
        gold = Lines(tags).ids
        shapes = list(ids.shapes)
        for s in shapes:
            for f in features(s):
                self.names.setdefault(f, len(self.names))
        self.weights = np.zeros((3, len(self.names), self.labels))
        rows, (before, after) = self._rows(shapes), data.neighbours()
        places = (data.ids, before, after)
        truth = np.eye(self.labels)[gold]
        true_pairs = np.zeros_like(self.pairs)
        for t in range(1, data.steps):
            n = data.active[t]
            np.add.at(true_pairs, (gold[data.first[t - 1]:data.first[t - 1] + n], gold[data.step(t)]), 1)
        values = [self.weights, self.pairs]
        moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
        for i in range(1, rounds + 1):
            table = self.emissions(shapes)
            expected, expected_pairs = self._marginals(data, sum(table[k][p] for k, p in enumerate(places)))
            by_shape = np.zeros((3, len(shapes), self.labels))
            for k, place in enumerate(places):
                np.add.at(by_shape[k], place, truth - expected)
            slope = np.zeros_like(self.weights)
            for column in rows.T:
                np.add.at(slope, (slice(None), column), by_shape)
            for v, g, (m, s) in zip(values, (slope, true_pairs - expected_pairs), moments, strict=True):
                g = g / len(lines) - decay * v
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v += rate * (m / (1 - 0.9**i)) / (np.sqrt(s / (1 - 0.99**i)) + 1e-8)
        return self

    def _marginals(self, data: Lines, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected labels and label pairs (forward-backward in log space)."""
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, data.steps):
            last = forward[data.first[t - 1]:][:data.active[t]]
            forward[data.step(t)] += np.logaddexp.reduce(last[:, :, None] + self.pairs, axis=1)
        for t in range(data.steps - 1, 0, -1):
            ahead = scores[data.step(t)] + backward[data.step(t)]
            backward[data.first[t - 1]:data.first[t - 1] + data.active[t]] = np.logaddexp.reduce(
                self.pairs + ahead[:, None, :], axis=2)
        both = forward + backward
        norm = np.logaddexp.reduce(both, axis=1, keepdims=True)
        pairs = np.zeros_like(self.pairs)
        for t in range(1, data.steps):
            at = data.step(t)
            joint = (forward[data.first[t - 1]:][:data.active[t], :, None] + self.pairs
                     + (scores[at] + backward[at])[:, None, :] - norm[at][:, :, None])
            pairs += np.exp(joint).sum(axis=0)
        return np.exp(both - norm), pairs

    def decode(self, data: Lines, table: np.ndarray) -> dict[int, list[int]]:
        """The likeliest labels (Viterbi) of each line that has one besides 0;
        ``table`` holds the emissions of all shape ids."""
        if not data.steps:
            return {}
        before, after = data.neighbours()
        best = table[0][data.ids] + table[1][before] + table[2][after]
        came = np.zeros(best.shape, np.int8)
        for t in range(1, data.steps):
            ways = best[data.first[t - 1]:][:data.active[t], :, None] + self.pairs
            came[data.step(t)] = ways.argmax(axis=1)
            best[data.step(t)] += ways.max(axis=1)
        tags = np.zeros(len(data.ids), np.int8)
        ends = data.first[data.length[data.length > 0] - 1] + np.arange(np.count_nonzero(data.length))
        tags[ends] = best[ends].argmax(axis=1)
        for t in range(data.steps - 1, 0, -1):
            now = np.arange(data.first[t], data.first[t + 1])
            tags[data.first[t - 1]:data.first[t - 1] + data.active[t]] = came[now, tags[now]]
        found: dict[int, list[int]] = {}
        marked = np.flatnonzero(tags)
        lanes = np.unique(marked - data.first[np.searchsorted(data.first, marked, side="right") - 1])
        for lane in lanes:
            found[int(data.order[lane])] = tags[data.first[:data.length[lane]] + lane].tolist()
        return found
