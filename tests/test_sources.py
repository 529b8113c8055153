"""Readers: Kafka records in the notification schema, and typed Parquet tables."""

from __future__ import annotations

import datetime as dt

from clickenrich.schema import TABLE_SCHEMAS
from clickenrich.sources.tables import read_log_tables, with_fixed_schema
from conftest import tables


def test_rows_of_a_database_get_the_fixed_schema(spark):
    # Column types as a driver might report them, and a column that no job knows.
    raw = spark.createDataFrame([("5", "Home", 7, "1", None, "x")],
                                "idaction string, name string, hash int, type string, url_prefix int, more string")
    typed = with_fixed_schema(raw, "actions")
    assert typed.schema == TABLE_SCHEMAS["actions"] and tuple(typed.first()) == (5, "Home", 7, 1, None)


def test_log_tables_have_the_fixed_schema(spark):
    t = read_log_tables(spark, tables("sf0.001"))
    assert set(t) == {"hits", "visits", "actions", "notifications"}
    assert dict(t["hits"].dtypes)["server_time"] == "timestamp_ntz"
    assert dict(t["visits"].dtypes)["location_ip"] == "binary"
    assert len(t["hits"].columns) == 34 and len(t["visits"].columns) == 53
