"""The visit history, the archive and the incremental backfill."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickenrich.operators import enrich
from clickenrich.operators.snapshots import current_visits
from clickenrich.sources import sinks
from clickenrich.sources.tables import read_table
from conftest import tables
from oracle import normalized


def test_late_states_split_the_spans_of_the_history(spark, scratch_dir):
    visits = read_table(spark, tables("odd"), "visits")
    whole = sinks.merge_visit_history(spark, visits, os.path.join(scratch_dir, "whole"), buckets=4)
    late = F.pmod(F.xxhash64("idvisit", "visit_last_action_time"), F.lit(3)) == 0
    path = os.path.join(scratch_dir, "parts")
    for part in (visits.where(~late), visits.where(late), visits):
        merged = sinks.merge_visit_history(spark, part, path, buckets=4)
    assert normalized(merged.collect()) == normalized(whole.collect())
    assert normalized(merged.where("valid_to is null").drop("valid_to").collect()) == normalized(current_visits(visits).collect())


def test_archive_is_partitioned_by_site_and_day(spark, scratch_dir):
    docs = enrich.enrich_hits(*(read_table(spark, tables("sf0.001"), t) for t in ("hits", "visits", "actions")))
    path = os.path.join(scratch_dir, "archive")
    sinks.archive_documents(docs, path)
    sites = [d for d in os.listdir(path) if d.startswith("idsite=")]
    assert sites and all(os.listdir(os.path.join(path, s))[0].startswith("event_date=") for s in sites)
    back = spark.read.parquet(path)
    assert back.count() == docs.count()
    assert back.where(F.col("event_date") != F.to_date("server_time")).count() == 0


def test_incremental_backfill_writes_each_hit_once(spark, scratch_dir):
    hits, visits, actions = (read_table(spark, tables("sf0.001"), t) for t in ("hits", "visits", "actions"))
    path = os.path.join(scratch_dir, "docs")
    median = hits.agg(F.expr("percentile_approx(idlink_va, 0.5)")).first()[0]
    sinks.append_new_documents(spark, hits.where(F.col("idlink_va") <= median), visits, actions, path)
    first = spark.read.parquet(path).count()
    sinks.append_new_documents(spark, hits, visits, actions, path)
    sinks.append_new_documents(spark, hits, visits, actions, path)
    written = spark.read.parquet(path)
    assert 0 < first < written.count()
    assert written.count() == written.select("idlink_va").distinct().count() == \
        hits.select("idlink_va").distinct().count()


def test_training_records_are_stored_compressed(spark, scratch_dir):
    records = spark.createDataFrame([("7", '{"idsite": 1}'), (None, '{"idsite": null}')], "key string, value string")
    path = os.path.join(scratch_dir, "feed")
    sinks.publish_records(records, sinks.FileFeed(path))
    assert all(f.endswith(".json.gz") for f in os.listdir(path) if f.startswith("part-"))
    assert normalized(spark.read.schema(records.schema).json(path).collect()) == normalized(records.collect())
