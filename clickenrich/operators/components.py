"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickenrich.session import written


def _stored(df: DataFrame) -> DataFrame:
    """A table, not a checkpoint: what is left of the links soon fits in a few
    small files, which are read by few tasks and joined by their known size."""
    return written(df, "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every linked row.

    ``links`` has two columns of ids, in any direction, repeats allowed. In
    each round every id takes its smallest neighbour as parent, chains of
    parents are shortened to their roots, and links are redrawn between roots.
    The rows left at least halve in practice, so the number of rounds grows
    with the logarithm of the longest chain.
    """
    a, b = links.columns
    open_links = _stored(_between(links.select(F.col(a).alias("a"), F.col(b).alias("b"))))
    ids = open_links.select(F.col("a").alias("id")).union(open_links.select("b")).distinct()
    labels = _stored(ids.withColumn("component", F.col("id")))
    while not open_links.isEmpty():
        parents = _roots(_stored(open_links.groupBy(F.col("b").alias("child")).agg(F.min("a").alias("root"))))
        labels = _stored(_renamed(labels, "component", parents))
        open_links = _stored(_between(_renamed(_renamed(open_links, "a", parents), "b", parents)))
    return labels


def _between(links: DataFrame) -> DataFrame:
    """Distinct links between different ids, the smaller first."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()


def _roots(parents: DataFrame) -> DataFrame:
    """Follow parents of parents, doubling the distance each time."""
    while True:
        up = parents.select(F.col("child").alias("root"), F.col("root").alias("above"))
        longer = _stored(parents.join(up, "root", "left").select("child", "root", "above"))
        if longer.where("above is not null").isEmpty():
            return parents
        parents = longer.select("child", F.coalesce("above", "root").alias("root"))


def _renamed(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    names = parents.select(F.col("child").alias(column), "root")
    return rows.join(names, column, "left").select(
        *[F.coalesce("root", column).alias(column) if c == column else c for c in rows.columns])
