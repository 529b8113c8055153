"""One person behind several visitor ids.

A browser that drops its cookies, or a second device, gets a new visitor id. A
login seen with both tells that they are one person. Each login ties its
visitors to the lowest of them, so a login that thousands share makes as many
links, not all their pairs; chains of logins are then followed to their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickenrich.functions.columns import folded
from clickenrich.functions.decode import visitor_id_text
from clickenrich.operators.components import connected_components

# Holds every unsigned 64-bit id, and orders them by value.
_ID = "decimal(20,0)"


def login_links(visits: DataFrame) -> DataFrame:
    """``visitor`` and ``first``: visitors that share a login with a lower one,
    whatever its case and surrounding white space, in any state of a visit."""
    seen = visits.select(folded("user_id").alias("login"), visitor_id_text("idvisitor").cast(_ID).alias("visitor")) \
        .where("login != '' and visitor is not null").distinct()
    first = seen.groupBy("login").agg(F.min("visitor").alias("first"), F.count("*").alias("n")).where("n > 1")
    return seen.join(first, "login").where("visitor != first").select("visitor", "first")


def link_visitors(hits: DataFrame, visits: DataFrame) -> DataFrame:
    """``idvisitor``, ``person_id`` (the lowest id of the person's visitors) and
    ``visitors`` (how many the person has) for every visitor in either table."""
    visitor = visitor_id_text("idvisitor").cast(_ID).alias("id")
    everyone = hits.select("idvisitor").distinct().union(visits.select("idvisitor").distinct()) \
        .select(visitor).where("id is not null").distinct()
    people = connected_components(login_links(visits))
    sizes = people.groupBy("component").agg(F.count("*").alias("visitors"))
    return everyone.join(people.join(sizes, "component"), "id", "left").select(
        F.col("id").cast("string").alias("idvisitor"),
        F.coalesce("component", "id").cast("string").alias("person_id"),
        F.coalesce("visitors", F.lit(1)).cast("long").alias("visitors"))
