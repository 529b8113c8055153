"""Personal data in texts: strict patterns, and what a trained model adds.

The patterns find e-mail and IP addresses, card and phone numbers of a fixed
form. A conditional random field over word shapes learns from a small table of
labelled lines how such data look in context, and marks further spans that no
pattern matches: a phone number without its country code, a card number with
other marks between its digits.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickenrich.llm.crf import ChainModel, Lines, ShapeIds
from clickenrich.llm.text import drawn, map_texts, shared

KINDS = ("email", "ip", "card", "phone")
#: A run that could start an e-mail or IP address is taken once and as a whole,
#: so long runs need no second look; it counts if the named rest follows.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(?P<rest>@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++(?P<rest>(\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Marked words in a row are one span up to so many digits.
MOST_DIGITS = {"email": 0, "ip": 0, "card": 19, "phone": 15}
SPANS = "array<struct<kind: string, start: long, end: long>>"


class Span(NamedTuple):
    kind: int
    start: int
    end: int


def _valid(kind: str, found: str) -> bool:
    """Whether a match passes the checks of its kind."""
    digits = [int(c) for c in found if "0" <= c <= "9"]
    if kind == "ip":
        parts = [p.lstrip("0") for p in found.split(".")]
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def strict_spans(text: str) -> list[Span]:
    """What the patterns match, by kind and place. A match that fails its check
    is dropped with all its characters."""
    raw = text.encode()
    digits = len(raw) > len(raw.translate(None, b"0123456789"))
    here = {"email": "@" in text, "ip": digits, "card": digits, "phone": digits and "+" in text}
    return [Span(k, *m.span()) for k, kind in enumerate(KINDS) if here[kind]
            for m in PATTERNS[kind].finditer(text) if ("rest" not in m.re.groupindex or m["rest"]) and _valid(kind, m[0])]


def _tags(line: str, at: int, spans: list[Span]) -> list[int]:
    """Label of each word of a line that starts at ``at``: 0, or kind + 1."""
    return [next((s.kind + 1 for s in spans if s.start < at + m.end() and at + m.start() < s.end), 0)
            for m in re.finditer(r"\S+", line)]


def example_lines(docs: DataFrame, sample: int = 5000) -> DataFrame:
    """A labelled table out of the texts themselves: lines of up to ``sample``
    documents with the patterns' finds as labels. It has the lines that hold
    finds or digits, and every 200th other one. The sample depends on doc_id."""
    ids = drawn(docs.where("text is not null").select("doc_id"), sample, ("doc_id",))
    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi")

    def columns(texts: list[str]) -> dict[str, list]:
        out = []
        for text in texts:
            spans, at, lines = strict_spans(text), 0, []
            for i, line in enumerate(text.split("\n")):
                tags = _tags(line, at, [s for s in spans if s.start < at + len(line) and at < s.end])
                if tags and (any(tags) or i % 200 == 199 or re.search("[0-9]", line)):
                    lines.append({"words": line.split(), "tags": tags})
                at += len(line) + 1
            out.append(lines)
        return {"lines": out}

    return map_texts(chosen, "lines array<struct<words: array<string>, tags: array<int>>>", columns) \
        .select(F.explode("lines").alias("line")).select("line.*")


def train(labelled: DataFrame, limit: int = 1500) -> ChainModel | None:
    """The model for a table of words and tags (0, or the number of the kind in
    ``KINDS`` from 1). At most ``limit`` rows are used, which bounds what this
    process holds. Without any labelled find there is nothing to learn."""
    rows = labelled.orderBy(F.xxhash64("words"), "words").limit(limit).collect()
    if not any(any(r.tags) for r in rows):
        return None
    return ChainModel(len(KINDS) + 1).fit([r.words for r in rows], [r.tags for r in rows])


class Finder:
    """Finds spans of both sorts in batches of texts."""

    def __init__(self, model: ChainModel | None):
        self.model, self.ids, self.table = model, ShapeIds(), None

    def _learned(self, texts: list[str]) -> list[list[Span]]:
        spans: list[list[Span]] = [[] for _ in texts]
        if self.model is None:
            return spans
        lines, where = [], []
        for i, text in enumerate(texts):
            at = 0
            for line in text.split("\n"):
                lines.append(list(map(self.ids.__getitem__, line.split())))
                where.append((i, at, at + len(line)))
                at += len(line) + 1
        if self.table is None or self.table.shape[1] < len(self.ids.shapes):
            self.table = self.model.emissions(list(self.ids.shapes))
        for number, tags in sorted(self.model.decode(Lines(lines), self.table).items()):
            i, start, end = where[number]
            last = 0
            for m, tag in zip(re.finditer(r"\S+", texts[i][start:end]), tags, strict=True):
                word = re.search(r"[0-9A-Za-z+(](.*[0-9A-Za-z)])?", m[0]) if tag else None
                if word:
                    a, b = start + m.start() + word.start(), start + m.start() + word.end()
                    whole = texts[i][spans[i][-1].start:b] if tag == last else ""
                    if whole and sum(c.isdigit() for c in whole) <= MOST_DIGITS[KINDS[tag - 1]]:
                        a = spans[i].pop().start
                    spans[i].append(Span(tag - 1, a, b))
                last = tag if word else 0
        # Shapes of words can't tell a card number from others; its checksum can.
        card = KINDS.index("card")
        return [[s for s in found if s.kind != card or _valid("card", text[s.start:s.end])]
                for text, found in zip(texts, spans, strict=True)]

    def find(self, texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
        """Per text, the patterns' spans, and those with the model's further
        ones that overlap none of them, by kind and place."""
        strict = [strict_spans(t) for t in texts]
        return strict, [sorted(base + [s for s in more if not any(s.start < b.end and b.start < s.end for b in base)])
                        for base, more in zip(strict, self._learned(texts), strict=True)]


def find_personal_data(docs: DataFrame, model: ChainModel | None) -> DataFrame:
    """doc_id, strict and spans: what the patterns find, and all finds, as
    kind, start and end (exclusive) in characters. Null texts have none."""
    finder = shared(docs.sparkSession, Finder(model))

    def columns(texts: list[str]) -> dict[str, list]:
        return {name: [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in spans] for spans in found]
                for name, found in zip(("strict", "spans"), finder().find(texts), strict=True)}

    return map_texts(docs, f"strict {SPANS}, spans {SPANS}", columns)


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
