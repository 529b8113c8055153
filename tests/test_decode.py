"""Decoding of the binary and text fields, against Python's own codecs."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import random

from pyspark.sql import functions as F

from clickenrich.functions.decode import (
    config_fingerprint,
    datetime_text_to_timestamp,
    ipv4_text,
    time_of_day_text,
    visitor_id_text,
)


def _apply(spark, fn, values, ddl):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {ddl}")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_visitor_ids(spark):
    values = [bytes.fromhex(h) for h in ("0000000000000001", "0123456789ABCDEF", "8000000000000000",
                                         "FFFFFFFFFFFFFFFF", "", "00", "010203", "000000000000000001")] + [None]
    assert _apply(spark, visitor_id_text, values, "binary") == [
        "1", "81985529216486895", "9223372036854775808", "18446744073709551615", None, "0", "66051", None, None]


def test_visitor_ids_random(spark):
    rng = random.Random(7)
    values = [rng.randbytes(rng.randint(1, 8)) for _ in range(200)]
    assert _apply(spark, visitor_id_text, values, "binary") == [str(int.from_bytes(v, "big")) for v in values]


def test_config_fingerprints(spark):
    values = [bytes.fromhex("0123456789ABCDEF"), b"", None] + [os.urandom(8) for _ in range(20)]
    expected = ["oc0dH8ZJEGjZEAcoPthEiQ==", "1B2M2Y8AsgTpgAmY7PhCfg==", None] + [
        base64.b64encode(hashlib.md5(v).digest()).decode() for v in values[3:]]
    assert _apply(spark, config_fingerprint, values, "binary") == expected


def _python_ipv4(b):
    if b is None or len(b) == 0:
        return None
    n = int.from_bytes(b, "big")
    if n > 0xFFFFFFFF:
        return None
    return ".".join(str((n >> s) & 255) for s in (24, 16, 8, 0))


def test_ip_addresses(spark):
    hexes = ["C0000201", "00000000", "FFFFFFFF", "20010DB8000000000000000000000001",
             "00000000000000000000FFFFC0000201", "00000000000000000000000000000001", "01", ""]
    values = [bytes.fromhex(h) for h in hexes] + [None]
    got = _apply(spark, ipv4_text, values, "binary")
    assert got == ["192.0.2.1", "0.0.0.0", "255.255.255.255", None, None, "0.0.0.1", "0.0.0.1", None, None]
    rng = random.Random(3)
    more = [rng.randbytes(rng.choice([4, 16, 5, 3])) for _ in range(100)]
    assert _apply(spark, ipv4_text, more, "binary") == [_python_ipv4(b) for b in more]


def test_first_action_times(spark):
    values = ["2026-03-01 10:11:12", "0000-00-00 00:00:00", "2026-02-30 00:00:00", "2026-03-01T10:11:12",
              "2026-3-1 1:2:3", "not a time", None, "2024-02-29 23:59:59"]
    assert _apply(spark, datetime_text_to_timestamp, values, "string") == [
        dt.datetime(2026, 3, 1, 10, 11, 12), None, None, None, None, None, None, dt.datetime(2024, 2, 29, 23, 59, 59)]


def test_local_times(spark):
    values = ["00:00:00", "23:59:59", "24:00:00", "12:60:00", "7:05:09", "07:05:09 ", None, "12:30:45"]
    assert _apply(spark, time_of_day_text, values, "string") == [
        "00:00:00", "23:59:59", None, None, None, None, None, "12:30:45"]
