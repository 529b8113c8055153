"""Tables with one row per key, in which an update costs what the update holds.

A store is a short row of parts, each a Parquet table. An update adds a part and
takes in the newest ones before it while they have at most twice the rows
gathered so far. Every part is thus more than twice as large as the next: a
billion rows lie in thirty parts at most, and a small update of a large store
leaves the large parts alone. Readers merge the parts.

The valid parts are named by a list, a single file that is published last. A run
that stops before leaves the store as it was and can be repeated. Nothing is
deleted: parts that the newest list does not name are no longer read, and can be
removed once no reader uses an older list.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickenrich.sources.sinks import read_or_none, write_table

LIST_SCHEMA = "parts array<struct<name: string, rows: long>>"


@dataclass(frozen=True)
class KeyedStore:
    """The store under ``path`` with one row per ``key``.

    With ``order_by`` the row with the greatest value stands, however late an
    older one arrives, and equal ones count as copies. Without it, the row of
    the latest update stands. Rows without a key count as rows of one key."""

    path: str
    key: str
    order_by: str | None = None

    def read(self, spark: SparkSession) -> DataFrame | None:
        """Every key's row, or None before the first update."""
        _, parts = self._newest_list(spark)
        return self._merged([self._part(spark, name) for name, _ in parts]) if parts else None

    def upsert(self, updates: DataFrame) -> None:
        """Merge ``updates`` into the store. Repeating an update changes no row."""
        spark = updates.sparkSession
        version, kept = self._newest_list(spark)
        name, rows = self._write_once_per_key(updates)
        if rows == 0 and kept:
            return
        gathered, taken_in = rows, [name]
        while kept and kept[-1][1] <= 2 * gathered:
            older, more = kept.pop()
            gathered, taken_in = gathered + more, [older, *taken_in]
        if len(taken_in) > 1:
            name, rows = self._write(self._merged([self._part(spark, part) for part in taken_in]))
        # Two updates at once would publish the same version; the second one fails and can be repeated.
        listed = spark.createDataFrame([([*kept, (name, rows)],)], LIST_SCHEMA)
        write_table(listed.coalesce(1), f"{self.path}/lists/version={version + 1}", mode="error")

    def _newest_list(self, spark: SparkSession) -> tuple[int, list[tuple[str, int]]]:
        lists = read_or_none(spark, f"{self.path}/lists")
        newest = None if lists is None else lists.orderBy(F.desc("version")).first()
        return (0, []) if newest is None else (newest.version, [tuple(part) for part in newest.parts])

    def _part(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/parts/{name}")

    def _write(self, rows: DataFrame) -> tuple[str, int]:
        name = uuid.uuid4().hex
        write_table(rows, f"{self.path}/parts/{name}", mode="error")
        return name, self._part(rows.sparkSession, name).count()

    def _write_once_per_key(self, updates: DataFrame) -> tuple[str, int]:
        """An update without an order mostly has each key once. It is written as it
        comes, and only if its keys' hashes then repeat, its rows are moved."""
        if self.order_by is None:
            name, rows = self._write(updates)
            updates = self._part(updates.sparkSession, name)
            if updates.select(F.xxhash64(self.key)).distinct().count() == rows:
                return name, rows
        return self._write(self._latest(updates.withColumn("_part", F.lit(0)), updates.columns))

    def _merged(self, parts: list[DataFrame]) -> DataFrame:
        """One row per key from ``parts``, oldest first. Rows of the first and
        largest part that no other part updates are passed on as they are."""
        first, *others = parts
        if not others:
            return first
        newer = others[0].withColumn("_part", F.lit(1))
        for number, part in enumerate(others[1:], 2):
            newer = newer.unionByName(part.withColumn("_part", F.lit(number)))
        updated = newer.select(F.col(self.key).alias("_updated")).distinct()
        same = F.col(self.key).eqNullSafe(F.col("_updated"))
        contested = first.join(updated, same, "left_semi").withColumn("_part", F.lit(0)).unionByName(newer)
        return first.join(updated, same, "left_anti").unionByName(self._latest(contested, first.columns))

    def _latest(self, rows: DataFrame, columns: list[str]) -> DataFrame:
        rank = F.struct(self.order_by, -F.col("_part")) if self.order_by else F.col("_part")
        return rows.groupBy(F.col(self.key).alias("_key")).agg(
            F.max_by(F.struct(*columns), rank).alias("row")).select("row.*")
