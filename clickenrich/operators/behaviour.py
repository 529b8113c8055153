"""What visitors do across their visits: where they go next, and a feature
table for machine learning.

A robot visit can hold a tenth of all hits. Everything here is first reduced
by keys that include more than the visitor or visit (the move, the page, the
day), so such a visit is spread over all tasks, and only counts meet at last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickenrich.functions.decode import visitor_id_text
from clickenrich.operators.lookups import AUTO, BROADCAST, choose_strategy

PAGE_URL = 1  # the action type of pages


def page_moves(hits: DataFrame, actions: DataFrame, strategy: str = AUTO) -> DataFrame:
    """Distinct ``idvisit``, ``from_id`` and ``to_id``: the visit went from one
    page to another one. Keys that are null or point to no page make no move."""
    pages = actions.where(F.col("type") == PAGE_URL).select("idaction")
    if choose_strategy(actions, strategy) == BROADCAST:
        pages = F.broadcast(pages)
    moves = hits.select("idvisit", F.col("idaction_url_ref").alias("from_id"), F.col("idaction_url").alias("to_id")) \
        .where(F.col("from_id") != F.col("to_id")).distinct()
    for end in ("from_id", "to_id"):
        moves = moves.join(pages, F.col(end) == F.col("idaction"), "left_semi")
    return moves


def recommend_next_pages(hits: DataFrame, actions: DataFrame, best: int = 10, strategy: str = AUTO) -> DataFrame:
    """For each page, the ``best`` pages that most visits moved on to.

    ``visits`` counts visits, not moves; ``share`` is their part of all visits
    that moved on from the page. Ties go to the lower id; names may be null."""
    moves = page_moves(hits, actions, strategy)
    leaving = moves.groupBy("from_id").agg(F.count_distinct("idvisit").alias("leaving"))
    order = Window.partitionBy("from_id").orderBy(F.desc("visits"), "to_id")
    top = moves.groupBy("from_id", "to_id").agg(F.count("*").alias("visits")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)

    def names(end: str) -> DataFrame:
        return actions.select(F.col("idaction").alias(f"{end}_id"), F.col("name").alias(f"{end}_url"))

    return top.join(leaving, "from_id").join(names("from"), "from_id").join(names("to"), "to_id").select(
        "from_id", "rank", "to_id", "from_url", "to_url", "visits", (F.col("visits") / F.col("leaving")).alias("share"))


def visitor_features(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """One row per visitor with everything they did, over distinct hits.

    The exact distinct counts are planned by Spark as one pass in two steps:
    distinct values per visitor first, then their number. Hits whose visitor id
    is null or cannot be decoded belong to nobody."""
    done = hits.select("idlink_va", visitor_id_text("idvisitor").alias("idvisitor"), "idvisit", "server_time",
                       "idaction_url", "idaction_event_category", "time_spent") \
        .where(F.col("idvisitor").isNotNull()).dropDuplicates(["idlink_va"])
    features = done.groupBy("idvisitor").agg(
        F.min("server_time").alias("first_seen"), F.max("server_time").alias("last_seen"),
        F.count_distinct(F.to_date("server_time")).alias("active_days"), F.count("*").alias("hits"),
        F.count_distinct("idvisit").alias("visits"), F.count_distinct("idaction_url").alias("urls"),
        F.count("idaction_event_category").alias("events"),
        F.coalesce(F.sum("time_spent"), F.lit(0)).cast("long").alias("time_spent"))
    converted = visits.groupBy("idvisit").agg(
        F.max_by("visit_goal_converted", "visit_last_action_time").alias("goal")).where(F.col("goal") == 1)
    # Copies of a hit don't matter here: each visit counts once.
    buyers = hits.select(visitor_id_text("idvisitor").alias("idvisitor"), "idvisit").distinct() \
        .join(converted, "idvisit", "left_semi").groupBy("idvisitor").agg(F.count("*").alias("converted_visits"))
    return features.join(buyers, "idvisitor", "left").withColumn(
        "converted_visits", F.coalesce("converted_visits", F.lit(0)).cast("long"))
