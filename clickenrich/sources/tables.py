"""Readers for the tracker's log tables.

Batch jobs read either Parquet snapshots (one folder or file per table) or
the tracker's database over JDBC. Every reader applies the fixed schema from
:mod:`clickenrich.schema`, so jobs never depend on inference.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickenrich.schema import TABLE_SCHEMAS

LOG_TABLES = ("hits", "visits", "actions", "notifications")


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table's Parquet snapshot under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def with_fixed_schema(df: DataFrame, name: str) -> DataFrame:
    """The columns that jobs know of the log table ``name``, with their types."""
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One log table from its Parquet snapshot, with the project's schema."""
    return with_fixed_schema(spark.read.parquet(table_path(tables_dir, name)), name)


def read_log_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in LOG_TABLES}


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The log table ``name``, which the tracker's database holds as ``table``.

    Give a numeric ``partition_column`` (an id) with its bounds for a parallel
    scan: Spark then opens ``num_partitions`` connections, each reading one id
    range. Filters written on the result are pushed into the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or num_partitions is None:
            raise ValueError("a partitioned JDBC scan needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return with_fixed_schema(reader.load(), name)
