"""Keyed stores against a dictionary, and what an update writes again."""

from __future__ import annotations

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from clickenrich.operators.snapshots import current_visits
from clickenrich.sources import keyed_store
from clickenrich.sources.keyed_store import KeyedStore
from clickenrich.sources.tables import read_table
from conftest import tables
from oracle import normalized

SCHEMA = "id long, at int, note string"


def _part_sizes(spark, store):
    return [rows for _, rows in store._newest_list(spark)[1]]


@pytest.mark.parametrize("order_by", [None, "at"])
def test_random_updates_equal_a_dictionary(spark, scratch_dir, order_by):
    store, want, draw = KeyedStore(os.path.join(scratch_dir, "store"), "id", order_by), {}, random.Random(5)
    assert store.read(spark) is None
    for size in (0, 40, 3, 1, 12, 60):
        ids = draw.sample([None, *range(80)], size)
        rows = [(i, draw.randrange(9), f"{size}-{n}" if order_by is None else None) for n, i in enumerate(ids)]
        store.upsert(spark.createDataFrame(rows, SCHEMA))
        for row in rows:
            if order_by is None or row[0] not in want or row[1] > want[row[0]][1]:
                want[row[0]] = row
        assert sorted(map(str, map(tuple, store.read(spark).collect()))) == sorted(map(str, want.values()))
        sizes = _part_sizes(spark, store)
        assert all(older > 2 * newer for older, newer in zip(sizes, sizes[1:]))


def test_a_small_update_leaves_the_large_part_alone(spark, scratch_dir):
    store = KeyedStore(os.path.join(scratch_dir, "store"), "id")
    store.upsert(spark.range(10_000).select("id", F.lit("old").alias("note")))
    held = set(glob.glob(f"{store.path}/parts/*/*.parquet"))
    for start in range(0, 100, 10):
        store.upsert(spark.range(start, start + 10).select("id", F.lit("new").alias("note")))
    added = set(glob.glob(f"{store.path}/parts/*/*.parquet")) - held
    assert spark.read.parquet(*added).count() < 1_000
    assert _part_sizes(spark, store)[0] == 10_000
    assert {r.note: r["count"] for r in store.read(spark).groupBy("note").count().collect()} == {"old": 9_900, "new": 100}


def test_an_update_that_stops_before_its_list_changes_nothing(spark, scratch_dir, monkeypatch):
    store = KeyedStore(os.path.join(scratch_dir, "store"), "id")
    store.upsert(spark.range(5))
    write = keyed_store.write_table

    def stop_at_list(df, path, mode):
        if "/lists/" in path:
            raise OSError("made-up stop")
        write(df, path, mode)

    monkeypatch.setattr(keyed_store, "write_table", stop_at_list)
    with pytest.raises(OSError):
        store.upsert(spark.range(3, 9))
    monkeypatch.undo()
    assert store.read(spark).count() == 5
    store.upsert(spark.range(3, 9))
    assert sorted(r.id for r in store.read(spark).collect()) == list(range(9))


def test_current_visits_keep_the_latest_state(spark, scratch_dir):
    visits = read_table(spark, tables("odd"), "visits")
    store = KeyedStore(os.path.join(scratch_dir, "current"), "idvisit", order_by="visit_last_action_time")
    cut = visits.agg(F.expr("percentile_approx(visit_last_action_time, 0.5)")).first()[0]
    want = normalized(current_visits(visits).collect())
    newer = F.col("visit_last_action_time") > F.lit(cut)
    store.upsert(visits.where(newer))
    store.upsert(visits.where(~newer))  # late, older states
    assert normalized(store.read(spark).collect()) == want
    store.upsert(visits)  # a replay changes nothing
    assert normalized(store.read(spark).collect()) == want


def test_rows_are_moved_only_if_keys_repeat(spark, scratch_dir, monkeypatch):
    moved, latest = [], KeyedStore._latest
    monkeypatch.setattr(KeyedStore, "_latest", lambda *args: moved.append(1) or latest(*args))
    for name, keys in (("once", [1, 2, None]), ("twice", [1, 2, 2, None, None])):
        store = KeyedStore(f"{scratch_dir}/{name}", "k")
        store.upsert(spark.createDataFrame([(k, "x") for k in keys], "k long, v string"))
        assert store.read(spark).count() == 3 and bool(moved) == (name == "twice")
