"""Labelled examples for models of returning visitors.

Each visit is described by what was known when it ended, and labelled with
whether the visitor came back within a week. A visitor's hits are counted by
day first; only the day on which a visit starts is looked at hit by hit. The
hits of a robot are thus spread over days and tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickenrich.functions.decode import visitor_id_text


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))


def visit_spans(hits: DataFrame) -> DataFrame:
    """``idvisit``, ``idvisitor`` (decoded, of the lowest hit id), ``started``,
    ``ended`` and ``hits`` for every visit in the hit log. Copies count once."""
    distinct = hits.select("idlink_va", "idvisit", "idvisitor", "server_time").dropDuplicates(["idlink_va"])
    # The first hit's visitor goes through min in a struct, as min_by would skip a null.
    first = F.min(F.struct("idlink_va", "idvisitor"))
    return distinct.groupBy("idvisit").agg(
        first.alias("first"), F.min("server_time").alias("started"), F.max("server_time").alias("ended"),
        F.count("*").alias("hits")).select(
        "idvisit", visitor_id_text("first.idvisitor").alias("idvisitor"), "started", "ended", "hits")


def _before(spans: DataFrame, hits: DataFrame) -> DataFrame:
    """``idvisit``, ``earlier_hits`` and ``last_seen``: the visitor's hits from
    before the visit started."""
    seen = hits.select("idlink_va", "idvisit", "server_time").dropDuplicates(["idlink_va"]) \
        .join(spans.select("idvisit", "idvisitor"), "idvisit") \
        .groupBy("idvisitor", F.col("server_time").alias("at")).agg(F.count("*").alias("n")) \
        .withColumn("day", F.to_date("at"))
    up_to_day = Window.partitionBy("idvisitor").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select("idvisitor", F.col("started").alias("at"), F.to_date("started").alias("day"), "idvisit")
    days = seen.groupBy("idvisitor", "day").agg(F.sum("n").alias("n"), F.max("at").alias("last")).select(
        "idvisitor", "day", F.sum("n").over(up_to_day).alias("n_days"), F.max("last").over(up_to_day).alias("last_days"))
    # A visit's own first hit makes sure that its day is there.
    within_day = Window.partitionBy("idvisitor", "day").orderBy(_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    marked = seen.select("idvisitor", "day", "at", "n", F.lit(None).cast("long").alias("idvisit")).unionByName(
        starts.withColumn("n", F.lit(None).cast("long")))
    placed = marked.withColumn("n_day", F.sum("n").over(within_day)).withColumn(
        "last_day", F.max(F.when(F.col("n").isNotNull(), F.col("at"))).over(within_day)).where("idvisit is not null")
    return placed.join(days, ["idvisitor", "day"]).select(
        "idvisit", (F.coalesce("n_day", F.lit(0)) + F.coalesce("n_days", F.lit(0))).alias("earlier_hits"),
        F.coalesce("last_day", "last_days").alias("last_seen"))


def label_visits(hits: DataFrame, visits: DataFrame, within: str = "7 days") -> DataFrame:
    """One row per visit whose visitor is known: what was known of the visitor
    when it ended, and ``returned``: whether another of the visitor's visits
    started after that and within the time given. It is null where the hit log
    ends before that time does. ``converted`` counts any state recorded up to
    the end, of this or another visit of the visitor."""
    spans = visit_spans(hits).where(F.col("idvisitor").isNotNull())
    log_end = hits.agg(F.max("server_time").alias("log_end"))
    first_goal = visits.where(F.col("visit_goal_converted") == 1).groupBy("idvisit").agg(
        F.min("visit_last_action_time").alias("at")).join(spans.select("idvisit", "idvisitor"), "idvisit") \
        .groupBy("idvisitor").agg(F.min("at").alias("first_goal"))
    before = Window.partitionBy("idvisitor").orderBy(_micros("started")).rangeBetween(Window.unboundedPreceding, -1)
    counted = spans.withColumn("earlier_visits", F.count("*").over(before))
    # Starts and ends of all visits in one line: after an end comes the next start.
    after = Window.partitionBy("idvisitor").orderBy(_micros("at")).rangeBetween(1, Window.unboundedFollowing)
    following = spans.select("idvisitor", "idvisit", F.inline(F.array(
        F.struct(F.col("started").alias("at"), F.lit(True).alias("starts")),
        F.struct(F.col("ended").alias("at"), F.lit(False).alias("starts"))))) \
        .withColumn("next_start", F.min(F.when(F.col("starts"), F.col("at"))).over(after)) \
        .where("not starts").select("idvisit", "next_start")
    deadline = F.col("ended") + F.expr(f"interval {within}")
    return (
        counted.join(_before(spans, hits), "idvisit").join(following, "idvisit").join(first_goal, "idvisitor", "left")
        .crossJoin(F.broadcast(log_end))  # a single row
        .select("idvisit", "idvisitor", "started", "ended", "hits", "earlier_visits", "earlier_hits", "last_seen",
                F.coalesce(F.col("first_goal") <= F.col("ended"), F.lit(False)).alias("converted"),
                F.when(deadline <= F.col("log_end"), F.coalesce(F.col("next_start") <= deadline, F.lit(False)))
                .alias("returned")))
