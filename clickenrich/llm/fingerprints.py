"""Fingerprints of documents by the I-Match method.

Terms that most texts use say little about a text, and terms that hardly any
text uses are often slips. The lexicon holds the terms between: those whose
inverse document frequency lies in a band. A text's distinct lexicon terms are
sorted and hashed, once for each of several random subsets of the lexicon. An
edit changes the hashes of those subsets only that hold a changed term.

A subset keeps about one or two terms of a text, whatever its length: subsets
come in sizes of a half, a quarter, an eighth of the lexicon and so on, and a
text uses the two sizes that suit its number of terms. Texts whose numbers differ
by less than a factor of two share at least one size; others are not alike.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickenrich.llm.text import PLAIN_TABLE, map_texts, shared

SUBSETS = 32
#: Odd factors that deal the terms anew for each subset.
FACTORS = np.random.default_rng(13).integers(1 << 62, 1 << 63, SUBSETS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
#: Distinct terms counted in a task before their counts are sent on.
TERMS_HELD = 300_000


@dataclass(frozen=True)
class Band:
    """Shares of all texts that a lexicon term occurs in, at least and at most.

    The lexicon has at most (distinct terms of an average text) / ``least``
    terms, however many texts there are.
    """

    least: float = 0.001
    most: float = 0.02


def terms(text: str) -> set[bytes]:
    """Distinct words of letters and digits, A-Z lower-cased."""
    return set(text.encode().translate(PLAIN_TABLE).split())


def document_frequencies(docs: DataFrame) -> DataFrame:
    """term and n, the number of texts that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(counts: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["term", "n"])

        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(terms(text.as_py()))
                if len(held) > TERMS_HELD:
                    yield sent(held)
                    held = Counter()
        yield sent(held)

    return docs.where("text is not null").select("text").mapInArrow(count, "term binary, n long") \
        .groupBy("term").agg(F.sum("n").alias("n"))


def lexicon(docs: DataFrame, band: Band = Band()) -> dict[bytes, int]:
    """The terms in the band with a random number each; see ``Band`` for how
    many there can be."""
    total = docs.count()
    found = document_frequencies(docs).where(F.col("n").between(band.least * total, band.most * total))
    rows = found.select("term", F.xxhash64("term").alias("number")).toArrow()
    return dict(zip(rows["term"].to_pylist(), rows["number"].to_pylist(), strict=True))


def fingerprint(found: np.ndarray) -> str:
    """The fingerprint of a text whose terms have the numbers ``found``: the
    smaller size's number, and for each of two sizes four hex digits a subset
    (0000 if it holds no term of the text)."""
    ids = np.unique(found).view(np.uint64)
    size = max(len(ids).bit_length() - 1, 0)
    dealt = ids * FACTORS[:, None]
    hashes = []
    for s in (size, size + 1):
        for held in dealt >> np.uint64(64 - s) == 0 if s else np.ones(dealt.shape, bool):
            hashes.append(zlib.crc32(ids[held].tobytes()) % 65535 + 1 if held.any() else 0)
    return f"{size:02x}" + "".join(f"{h:04x}" for h in hashes)


def alike(a: str | None, b: str | None) -> float:
    """Share of equal hashes, of those where either text has terms, over the
    sizes that both fingerprints have; 0 without any."""
    if a is None or b is None:
        return 0.0
    width = 4 * SUBSETS
    sizes = [{int(f[:2], 16) + i: f[2 + i * width:][:width] for i in (0, 1)} for f in (a, b)]
    pairs = [(sizes[0][s][i:i + 4], sizes[1][s][i:i + 4]) for s in sizes[0].keys() & sizes[1].keys()
             for i in range(0, width, 4)]
    held = [x == y for x, y in pairs if (x, y) != ("0000", "0000")]
    return sum(held) / len(held) if held else float(a == b)


def fingerprints(docs: DataFrame, known: dict[bytes, int], keep: tuple[str, ...] = ("doc_id",),
                 text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The ``keep`` columns of every row and the fingerprint of its text.

    Equal texts have equal fingerprints. A text without any lexicon term is
    fingerprinted by all its terms; null counts as empty, which has none.
    """
    numbers = shared(docs.sparkSession, known)

    def columns(texts: list[str]) -> dict[str, list]:
        by_term, out = numbers(), []
        for t in texts:
            words = terms(t)
            found = [by_term[w] for w in words if w in by_term] or [zlib.crc32(w) for w in words]
            out.append(fingerprint(np.array(found, np.int64)))
        return {name: out}

    return map_texts(docs, f"{name} string", columns, keep, text)


def likeness(a: str, b: str) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1."""
    return F.udf(alike, "double", useArrow=True)(a, b)
