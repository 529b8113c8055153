"""Mixing of sources to target shares, in words.

A source whose target exceeds its size is taken in complete epochs first. The
rest of its target is a weighted random sample without replacement
(Efraimidis-Spirakis): each document draws an exponential key with its quality
weight as rate, and documents are taken in key order until the budget is met.

No source is sorted as a whole. Keys fall into ranges of a few thousand
documents; running totals of the ranges show the one range in which a source's
budget ends, and only there are documents put in order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickenrich.llm.text import SPACE, cut_lineage


@dataclass(frozen=True)
class MixPlan:
    """``budget`` is the share of all words to take, ``most_epochs`` how often
    a document may be repeated."""

    budget: float = 1.5
    most_epochs: int = 2
    seed: int = 17
    docs_per_range: int = 5000


#: Rates of keys between which those of any weight lie, see ``even_place``.
RATES = [10.0**power for power in range(-6, 4)]


def even_place(key: Column) -> Column:
    """A place from 0 to 1 that grows with an exponential ``key``. Keys of rate
    1 would be spread evenly by 1 - exp(-key), but those of low rates would
    crowd at its end. The mean over rates from 1000 to a millionth leaves no
    range with more than some thirty times its share, whatever the weights."""
    return reduce(add, [1 - F.exp(-key * rate) for rate in RATES]) / len(RATES)


def word_count(text: str = "text") -> Column:
    """Words of a text, split at white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """Target words per source from a table of source, source_size and weight.

    Sources share the budget by weight. None gets more than ``most_epochs``
    times its size; what is cut there goes to the others by weight. The table
    has a row for each source, as someone has stated its weight.
    """
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source")
    limited = (
        sizes.withColumn("most", F.col("source_size") * F.lit(float(plan.most_epochs)))
        .withColumn("taken_before", F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)),
                                               F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("words", F.sum("source_size").over(Window.partitionBy()) * plan.budget))
    # Words per weight if all sources with lower limits are at their limit;
    # right for the first source that stays below its own.
    share = (F.col("words") - F.col("taken_before")) / F.col("weight_left")
    open_share = F.max(F.when(share * F.col("weight") <= F.col("most"), share)).over(Window.partitionBy())
    return limited.select(
        "source", "source_size",
        F.least("most", F.coalesce(open_share * F.col("weight"), "most")).alias("target"))


def mix(docs: DataFrame, weights: DataFrame, quality: str | None = None, plan: MixPlan = MixPlan()) -> DataFrame:
    """doc_id, size, source_size, target and epochs (how often the mix takes
    the document) for every row of ``docs``.

    ``docs`` has doc_id, source and size in words (see ``word_count``).
    ``weights`` has source and weight; a null source is one of its own, and a
    source without weight is not taken. ``quality`` names a column of positive
    weights; without it, or where it is null, documents count alike. The
    result depends on doc_id and ``seed`` only, so reruns agree. Documents
    without words are never taken in the sampled part.
    """
    unit = (F.xxhash64("doc_id", F.lit(plan.seed)).bitwiseAND(2**52 - 1) + 0.5) / 2.0**52
    rate = F.greatest(F.coalesce(F.col(quality), F.lit(1.0)), F.lit(1e-6)) if quality else F.lit(1.0)
    sized = cut_lineage(docs.select(
        "doc_id", "source", "size", (-F.log(unit) / rate).alias("key")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    known = weights.select(F.col("source").alias("of"), "weight")
    weighted = totals.join(known, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    targets = source_targets(weighted.where("weight > 0"), plan)
    budgets = cut_lineage(
        weighted.select("source", "source_size", F.ceil(F.col("docs") / plan.docs_per_range).alias("ranges"))
        .join(targets.select(F.col("source").alias("of"), "target"), F.col("source").eqNullSafe(F.col("of")), "left")
        .select(F.col("source").alias("of"), "source_size", "ranges", F.coalesce("target", F.lit(0.0)).alias("target"))
        .withColumn("full", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0))
        .withColumn("rest", F.col("target") - F.col("full") * F.col("source_size")))

    placed = (
        sized.join(budgets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("range", F.floor(even_place(F.col("key")) * F.col("ranges") * len(RATES))))
    ranges = placed.groupBy("source", "range").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = Window.partitionBy("source").orderBy("range")
    last = (
        ranges.withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .where("before < rest").groupBy("source")
        .agg(F.max_by(F.struct("range", "before"), "range").alias("last"))
        .select(F.col("source").alias("ends"), "last.*").withColumnRenamed("range", "last_range"))
    placed = placed.join(last, F.col("source").eqNullSafe(F.col("ends")), "left")
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id")
    edge = placed.where("range = last_range").withColumn(
        "middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
    others = placed.where("last_range is null or range != last_range").withColumn("middle", F.lit(None).cast("double"))
    sampled = (F.col("size") > 0) & F.coalesce(
        F.when(F.col("range") == F.col("last_range"), F.col("middle") <= F.col("rest"))
        .otherwise(F.col("range") < F.col("last_range")), F.lit(False))
    return edge.unionByName(others).select(
        "doc_id", "size", "source_size", "target", (F.col("full") + sampled.cast("long")).alias("epochs"))


def take(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. ``mixed`` has a
    row for each of them; those with equal or no doc_id are paired by number."""
    def numbered(rows: DataFrame, name: str, order: Column) -> DataFrame:
        return rows.withColumn(name, F.row_number().over(Window.partitionBy("doc_id").orderBy(order)))

    wanted = numbered(mixed, "_pair", F.desc("epochs")).where("epochs > 0").select(
        F.col("doc_id").alias("_taken"), "_pair", F.col("epochs").alias("_epochs"))
    rows = numbered(docs, "_number", F.xxhash64("text"))
    return rows.join(wanted, F.col("doc_id").eqNullSafe(F.col("_taken")) & (F.col("_number") == F.col("_pair"))) \
        .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_epochs").cast("int")))).select(*docs.columns)
