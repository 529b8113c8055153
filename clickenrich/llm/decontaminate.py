"""Removal of benchmark passages from training texts.

All test items are held in one generalised suffix automaton over their words.
A document's words stream through it once; the automaton always knows the
longest run of words, ending at the current one, that stands in some item. Runs
of a window's length are leaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickenrich.llm.text import PLAIN_TABLE, map_texts, shared
from clickenrich.session import written

#: Words of items that one automaton holds; further items get further
#: automata. It bounds what is sent to the executors to some 50 MB.
WORDS_AT_ONCE = 100_000


class ItemAutomaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        # The longest suffix state that still holds a run of a window's length.
        self.at_window = [0] * len(self.length)
        for v in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            up = self.link[v]
            self.at_window[v] = self.at_window[up] if self.length[up] >= window else v
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, tuple[int, set[str]]] = {}
        for name, words in items:
            if len(words) >= window:
                for _, state, run in self._runs(words, window):
                    if run >= window:
                        self.owners.setdefault(self.at_window[state], set()).add(name)
            elif words:
                state = 0
                for w in words:
                    state = self.step[state][w]
                self.short.setdefault(state, (len(words), set()))[1].add(name)
        # The nearest state up the suffix links that is a whole short item.
        self.next_short = [0] * len(self.length)
        for v in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.next_short[v] = v if v in self.short else self.next_short[self.link[v]]
        self.shortest = min([window, *(n for n, _ in self.short.values())])

    def _state(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, p: int, w: bytes) -> int:
        """The state for the runs up to ``p`` followed by ``w``, cut off from
        longer runs that end elsewhere too."""
        q = self.step[p][w]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.step[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.step[p].get(w) == q:
            self.step[p][w] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, w: bytes) -> int:
        if w in self.step[last]:
            return self._split(last, w)
        new = self._state(self.length[last] + 1, {}, 0)
        p = last
        while p >= 0 and w not in self.step[p]:
            self.step[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, w)
        return new

    def _runs(self, words: list[bytes], least: int) -> Iterator[tuple[int, int, int]]:
        """(position, state, length) wherever a run of ``least`` words ends."""
        step, link, length = self.step, self.link, self.length
        state = run = 0
        for i, w in enumerate(words):
            to = step[state].get(w)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = step[state].get(w)
            if to is None:
                continue
            state = to
            run += 1
            if run >= least:
                yield i, state, run

    def leaks(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Merged spans [start, end) of leaked words, and the items they are from."""
        spans: list[list[int]] = []
        names: set[str] = set()
        for i, state, run in self._runs(words, self.shortest):
            width = 0
            if run >= self.window:
                width = self.window
                names |= self.owners[self.at_window[state]]
            at = self.next_short[state]
            while at:
                n, owners = self.short[at]
                if n <= run:
                    width = max(width, n)
                    names |= owners
                at = self.next_short[self.link[at]]
            if width:
                start = i + 1 - width
                while spans and start <= spans[-1][1]:
                    start = min(start, spans.pop()[0])
                spans.append([start, i + 1])
        return spans, names


@dataclass(frozen=True)
class LeakLimits:
    """A run of ``window`` words of an item is a leak. A document is dropped
    when leaks cover more than ``max_coverage`` of its words; else they are cut."""

    window: int = 10
    max_coverage: float = 0.2


def _item_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN_TABLE).split()


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items in blocks of about ``WORDS_AT_ONCE`` words. They reach this
    process one partition at a time."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = _item_words(row[1])
        if block and size + len(words) > WORDS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((row[0] or "", words))
        size += len(words)
    yield block


SPANS = "array<struct<start: long, end: long, from_char: long, to_char: long>>"


def _placed(text: str, spans: list[list[int]]) -> list[dict[str, int]]:
    """Spans of words with the characters they cover."""
    if not spans:
        return []
    raw = text.encode()
    at = [m.span() for m in re.finditer(rb"\S+", raw.translate(PLAIN_TABLE))]
    chars = [(len(raw[:at[a][0]].decode()), len(raw[:at[b - 1][1]].decode())) for a, b in spans]
    return [{"start": a, "end": b, "from_char": x, "to_char": y} for (a, b), (x, y) in zip(spans, chars, strict=True)]


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, keep: str = "doc_id") -> DataFrame:
    """The ``keep`` column, n_words, spans (leaked words and the characters they cover, ends
    exclusive) and items (sorted ids) for every document.

    A text without words, or null, has no leaks; so has every text when there
    are no items. An item of fewer words than a window is one window; one
    without words is none. Repeated items count once per id. Every row has its
    own result, whatever its id.
    """
    blocks = _blocks(items)
    first, second = next(blocks), next(blocks, None)
    if second is None:
        return _find(docs, first, window, (keep,))
    # Stored with a number for each row, by which the passes' results meet.
    rows = written(docs.select(F.monotonically_increasing_id().alias("_row"), keep, F.col("text").alias("_passed")), "texts")
    found = [_find(rows, block, window, ("_row",), "_passed") for block in chain([first, second], blocks)]
    merged = reduce(DataFrame.union, found).groupBy("_row").agg(
        F.first("n_words").alias("n_words"),
        _merged(F.array_sort(F.flatten(F.collect_list("spans")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return rows.select("_row", keep).join(merged, "_row").drop("_row")


def _find(docs: DataFrame, block: list[tuple[str, list[bytes]]], window: int, keep: tuple[str, ...],
          text: str = "text") -> DataFrame:
    """The ``keep`` columns with the leaks of one block of items."""
    automaton = shared(docs.sparkSession, ItemAutomaton(block, window))

    def columns(texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {"n_words": [], "spans": [], "items": []}
        for text in texts:
            words = _item_words(text)
            spans, names = automaton().leaks(words)
            out["n_words"].append(len(words))
            out["spans"].append(_placed(text, spans))
            out["items"].append(sorted(names))
        return out

    return map_texts(docs, f"n_words long, spans {SPANS}, items array<string>", columns, keep, text)


def _merged(spans: Column) -> Column:
    """Sorted spans with touching ones joined."""
    def add(done: Column, s: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
                          last["from_char"].alias("from_char"),
                          F.greatest(last["to_char"], s["to_char"]).alias("to_char"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))) \
            .otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, F.array().cast(SPANS), add)


def leaked_words(spans: str = "spans") -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def _without_spans(text: Column, spans: Column) -> Column:
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("long").alias("done"))
    return F.aggregate(
        spans, start,
        lambda t, s: F.struct(
            F.concat(t["kept"], F.substring(text, t["done"].cast("int") + 1, (s["from_char"] - t["done"]).cast("int")))
            .alias("kept"), s["to_char"].alias("done")),
        lambda t: F.concat(t["kept"], F.substring(text, t["done"].cast("int") + 1, F.length(text))))


def remove_leaks(docs: DataFrame, items: DataFrame, limits: LeakLimits = LeakLimits()) -> DataFrame:
    """The documents, with all their columns, without leaks: short ones are cut
    from the text, and documents covered beyond the limit are dropped."""
    whole = docs.select(F.struct(*docs.columns).alias("_doc"), "text")
    found = find_leaks(whole, items, limits.window, "_doc").where(
        (F.size("spans") == 0) | (leaked_words() / F.col("n_words") <= limits.max_coverage))
    text = F.col("_doc.text")
    cut = F.when(F.size("spans") == 0, text).otherwise(_without_spans(text, F.col("spans")))
    return found.select(*[cut.alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns])
