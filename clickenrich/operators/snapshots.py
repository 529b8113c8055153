"""Clean snapshots of the raw extracts: each hit once, each visit's latest state.

The hit log arrives as overlapping extracts, so a hit can appear several
times; the copies are equal, so keeping any one is exact. The visit table is
an incremental extract with one row per recorded state; the state with the
greatest ``visit_last_action_time`` is the current one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickenrich.schema import HITS_SCHEMA, VISITS_SCHEMA


def distinct_hits(hits: DataFrame) -> DataFrame:
    """Each hit once (one row per ``idlink_va``), all columns as stored.

    One shuffle on ``idlink_va``; ids are unique, so the exchange is even.
    Copies are rare, so nothing is gained by combining before the shuffle:
    the rows are exchanged first and the copies dropped in parallel after it.
    """
    return hits.repartition("idlink_va").dropDuplicates(["idlink_va"]).select(
        [f.name for f in HITS_SCHEMA.fields])


def distinct_visit_states(visits: DataFrame) -> DataFrame:
    """Each recorded visit state once: rows equal in idvisit and
    visit_last_action_time are copies."""
    return visits.dropDuplicates(["idvisit", "visit_last_action_time"])


def current_visits(visits: DataFrame, columns: Sequence[str] = tuple(VISITS_SCHEMA.names)) -> DataFrame:
    """One row per ``idvisit``: its state with the greatest ``visit_last_action_time``.

    The latest state is picked with ``max_by`` inside a grouped aggregation,
    so each task first reduces its own rows to one per visit before the
    shuffle. A visit with very many states (a robot) therefore costs one row
    per task in the exchange, not one row per state. The result does not
    depend on the order in which the states arrive. Only ``columns`` are moved,
    packed before they are compared, so that a step copies a state as a whole.
    """
    packed = visits.select("idvisit", "visit_last_action_time", F.struct(*columns).alias("state"))
    latest = packed.groupBy("idvisit").agg(F.max_by("state", "visit_last_action_time").alias("s"))
    # The key itself, so that Spark knows the rows to lie by visit already.
    return latest.select([F.col(c) if c == "idvisit" else F.col("s").getField(c).alias(c) for c in columns])


def with_valid_to(states: DataFrame) -> DataFrame:
    """Distinct visit states with ``valid_to``: the time of the visit's next
    state, null for the latest. A visit's states are put in order day by day,
    so a visit with very many of them is spread over tasks."""
    dated = states.withColumn("__day", F.to_date("visit_last_action_time"))
    in_day = Window.partitionBy("idvisit", "__day").orderBy("visit_last_action_time")
    days = dated.groupBy("idvisit", "__day").agg(F.min("visit_last_action_time").alias("__first")).withColumn(
        "__next_day", F.lead("__first").over(Window.partitionBy("idvisit").orderBy("__day"))).drop("__first")
    return (
        dated.withColumn("__next", F.lead("visit_last_action_time").over(in_day))
        .join(days, ["idvisit", "__day"])
        .select(*states.columns, F.coalesce("__next", "__next_day").alias("valid_to")))


def hit_order_lateness(hits: DataFrame, hits_per_range: int = 100_000) -> DataFrame:
    """Hits recorded as earlier than a hit with a lower id in the same visit.

    For each distinct hit: the latest ``server_time`` among the visit's hits
    with a lower ``idlink_va``; the hit is late when its own time is older.
    Returns ``idlink_va``, ``idvisit``, ``server_time``, ``previous_latest_time``
    and ``lateness_seconds`` for the late hits.

    A running maximum over each visit in id order would put a robot visit's
    hits into one task. Instead the ids are cut into ranges of about
    ``hits_per_range`` hits each: each (visit, range) is resolved by a window over its own rows, and the
    latest time of the visit's earlier ranges is carried in from a summary
    with one row per visit and range.
    """
    h = hits.select("idlink_va", "idvisit", "server_time").dropDuplicates(["idlink_va"])
    lo, hi, count = hits.agg(F.min("idlink_va"), F.max("idlink_va"), F.count("*")).first()
    if lo is None:
        return h.select("idlink_va", "idvisit", "server_time",
                        F.col("server_time").alias("previous_latest_time"),
                        F.lit(0.0).alias("lateness_seconds")).where(F.lit(False))
    width = max(1, (hi - lo + 1) * hits_per_range // count)
    ranged = h.withColumn("__r", F.floor((F.col("idlink_va") - F.lit(lo)) / F.lit(width)))
    per_range = ranged.groupBy("idvisit", "__r").agg(F.max("server_time").alias("__range_max"))
    before = Window.partitionBy("idvisit").orderBy("__r").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.withColumn("__carry", F.max("__range_max").over(before)).select("idvisit", "__r", "__carry")
    inside = Window.partitionBy("idvisit", "__r").orderBy("idlink_va").rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("__in", F.max("server_time").over(inside))
    prev = F.greatest(F.col("__in"), F.col("__carry"))
    return (
        within.join(carry, ["idvisit", "__r"], "left")
        .withColumn("previous_latest_time", prev)
        .where(F.col("server_time") < F.col("previous_latest_time"))
        .select(
            "idlink_va", "idvisit", "server_time", "previous_latest_time",
            (F.timestamp_diff("MICROSECOND", F.col("server_time"), F.col("previous_latest_time"))
             / F.lit(1_000_000.0)).alias("lateness_seconds"),
        )
    )
