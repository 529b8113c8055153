"""Quality rules whose thresholds come with a guarantee.

Each rule measures one share per document (symbols, capitals, repeated lines,
repeated words). Thresholds are chosen on labelled documents so that, in every
stratum, the share of good documents that the rules together reject stays below
``max_false_rejection`` with probability ``confidence``:

* Bad documents and a quarter of the good ones show where each rule separates
  them best. A rule that does not separate them is not used.
* All thresholds of a stratum then move together, from rejecting nothing
  towards those places. The other good documents test each step: it passes when
  the exact binomial probability of seeing so few of them rejected, if the true
  rate were at the limit, is small.
* Steps are tested in order, up to the first that fails, so they need no
  correction among themselves; only strata share the error probability. The
  last step that passes stands; without one, nothing is rejected there.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickenrich.llm.text import cut_lineage, map_texts

WINDOW_WORDS = 8
SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(0x41, 0x5B))

COUNTS = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
          "n_repeat_words long, n_capitals long")

#: Each rule's share of a document; high values are bad.
RULES = {
    "symbols": "coalesce(try_divide(n_symbols, word_chars), 0)",
    "capitals": "coalesce(try_divide(n_capitals, word_chars), 0)",
    "repeated_lines": "coalesce(try_divide(n_dup_lines, n_lines), 0)",
    "repeated_words": "coalesce(try_divide(n_repeat_words, n_words), 0)",
}


#: One in so many good documents shows where to put thresholds; the others test them.
GUIDES = 4


@dataclass(frozen=True)
class RiskControl:
    """Limits on rejecting good documents, and the thresholds to try."""

    max_false_rejection: float = 0.04
    confidence: float = 0.95
    thresholds: tuple[float, ...] = field(default=tuple(round(0.02 * i, 2) for i in range(1, 50)))


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words inside windows of ``window`` words that occur twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    key = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    width = 1
    while width < window:  # a window's key from the keys of its halves
        key = (key[:-width] * np.uint64(0x9E3779B97F4A7C15) ^ (key[:-width] >> np.uint64(29))) + key[width:]
        width *= 2
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(key, twice))
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    raw = text.encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip(SPACE)]
    chars = len(text) - len(raw) + len(raw.translate(None, SPACE))
    return (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words), len(raw) - len(raw.translate(None, CAPITALS)))


def measure(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``COUNTS`` per document. A null text has no words."""
    names = [c.split()[0] for c in COUNTS.split(", ")]

    def columns(texts: list[str]) -> dict[str, list]:
        return dict(zip(names, map(list, zip(*map(text_counts, texts), strict=True)), strict=True))

    return map_texts(docs, COUNTS, columns, keep)


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p): the regularised incomplete beta
    function I(1-p; n-k, k+1), by its continued fraction."""
    if k >= n:
        return 1.0
    a, b = n - k, k + 1
    if 1 - p > (a + 1) / (a + b + 2):
        return 1 - _incomplete_beta(b, a, p)
    return _incomplete_beta(a, b, 1 - p)


def _incomplete_beta(a: float, b: float, x: float) -> float:
    """I(x; a, b) where the fraction converges fast: x below the mean of the
    beta distribution. Evaluated front to back (Lentz)."""
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    value, c, d = 1.0, 1.0, 0.0
    for i in range(1, 100_000):
        m = i // 2
        if i % 2:
            term = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        else:
            term = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        d = 1 / (1 + term * d)
        c = 1 + term / c
        value *= c * d
        if abs(1 - c * d) < 1e-13:
            break
    return front / (a * value)


def choose_thresholds(measured: DataFrame, labels: DataFrame, control: RiskControl = RiskControl(),
                      ) -> DataFrame:
    """Per stratum, the map of rule to threshold (``limits``).

    ``measured`` has doc_id, stratum and ``COUNTS``; ``labels`` has doc_id and
    quality (1 good, 0 bad, null ignored). Rows counted here number strata x
    rules x thresholds at most.
    """
    known = measured.join(labels.select("doc_id", "quality").where("quality in (0, 1)"), "doc_id").select(
        "stratum", "quality", (F.pmod(F.xxhash64("doc_id"), F.lit(GUIDES)) == 0).alias("guides"),
        F.create_map(*[x for r, e in RULES.items() for x in (F.lit(r), F.expr(e))]).alias("shares"))
    aims = _best_thresholds(known.where("quality = 0 or guides"), control).withColumnRenamed("stratum", "of")

    # Steps from 1, where nothing is rejected, to 0, the best thresholds.
    steps = F.array(*[F.lit(t) for t in (0.0, *control.thresholds)])

    def moved(step: Column) -> Column:
        return F.transform_values("aims", lambda _, aim: aim + step * (1 - aim))

    def rejects(step: Column) -> Column:
        return F.exists(F.map_entries(moved(step)), lambda x: F.col("shares")[x["key"]] > x["value"])

    # A document on level L is rejected by the L steps nearest to 0.
    counted = known.where("quality = 1 and not guides").join(aims, F.col("stratum").eqNullSafe(F.col("of"))).groupBy(
        "stratum", F.size(F.filter(steps, rejects)).alias("level")).agg(F.count("*").alias("good"))
    table = counted.groupBy("stratum").agg(
        F.sum("good").alias("all_good"), F.collect_list(F.struct("level", "good")).alias("levels"))
    strata = table.agg(F.count("*").alias("strata"))
    chance = F.udf(lambda k, n: binomial_cdf(k, n, control.max_false_rejection), "double")
    lenient_first = Window.partitionBy("stratum").orderBy(F.desc("step"))
    last = (
        table.select("stratum", "all_good", "levels", F.posexplode(steps).alias("place", "step"))
        .withColumn("good", _above("place", "good"))
        .join(F.broadcast(strata))  # one row
        .withColumn("passes", chance("good", "all_good") <= F.lit(1 - control.confidence) / F.col("strata"))
        .withColumn("passes", F.min("passes").over(lenient_first))
        .where("passes").groupBy("stratum").agg(F.min("step").alias("step")))
    return last.join(aims, F.col("stratum").eqNullSafe(F.col("of"))).select(
        "stratum", moved(F.col("step")).alias("limits"))


def _above(place: str, name: str) -> Column:
    """Sum of ``name`` in ``levels`` above a place."""
    return F.aggregate("levels", F.lit(0).cast("long"),
                       lambda s, x: s + F.when(x["level"] > F.col(place), x[name]).otherwise(0))


def _best_thresholds(known: DataFrame, control: RiskControl) -> DataFrame:
    """Per stratum, the map of rule to the threshold that separates the labels
    best (``aims``), for rules that reject more bad documents than good ones.
    Good documents stand for ``GUIDES`` each."""
    grid = F.array(*[F.lit(t) for t in control.thresholds])
    shares = known.select("stratum", "quality", F.explode("shares").alias("rule", "share"))
    level = F.size(F.filter(grid, lambda t: t < F.col("share")))
    counted = shares.groupBy("stratum", "rule", level.alias("level")).agg(
        F.sum(F.when(F.col("quality") == 0, 1).otherwise(-GUIDES)).alias("gain"))
    # A document on level L is rejected by the first L thresholds.
    table = counted.groupBy("stratum", "rule").agg(F.collect_list(F.struct("level", "gain")).alias("levels"))
    best = (
        table.select("stratum", "rule", "levels", F.posexplode(grid).alias("place", "threshold"))
        .withColumn("gain", _above("place", "gain")).where("gain > 0").groupBy("stratum", "rule")
        .agg(F.max_by("threshold", F.struct("gain", "threshold")).alias("threshold")))
    return best.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "threshold"))).alias("aims"))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang", control: RiskControl = RiskControl(),
          ) -> DataFrame:
    """Verdict on every document: doc_id, ``COUNTS``, base_failed, failed_rules
    and kept.

    ``base_failed`` marks texts of under 20 words and texts with more than 30%
    repeated words. A null stratum is one of its own; a document without text
    has no words and fails. Repeated document rows get one verdict each.
    """
    rows = docs.select("doc_id", "text", F.col(stratum).cast("string").alias("stratum"))
    measured = cut_lineage(measure(rows, ("doc_id", "stratum")))
    limits = choose_thresholds(measured, labels, control).withColumnRenamed("stratum", "of")
    over = F.array_compact(F.array(*[
        F.when(F.expr(e) > F.col("limits")[r], F.lit(r)) for r, e in RULES.items()]))
    return (
        measured.join(limits, F.col("stratum").eqNullSafe(F.col("of")), "left")
        .withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
        .withColumn("failed_rules", over)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                "kept", "failed_rules"))
