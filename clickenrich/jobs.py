"""Runnable batch jobs: each reads the log tables from a folder of Parquet
snapshots and returns the job's result as a DataFrame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds
``hits.parquet``, ``visits.parquet``, ``actions.parquet`` and
``notifications.parquet``. Jobs that write (archive, feed, stores) put their
output under the session's shared folder and return it read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickenrich.functions.decode import (
    config_fingerprint,
    datetime_text_to_timestamp,
    ipv4_text,
    time_of_day_text,
    visitor_id_text,
)
from clickenrich.operators import documents as layouts
from clickenrich.operators import behaviour, enrich, lookups, notifications as notes, people, predict, returns, snapshots
from clickenrich.plans import batch
from clickenrich.schema import VISIT_ROLES
from clickenrich.session import job_dir, passing_tables
from clickenrich.sources import sinks
from clickenrich.sources.keyed_store import KeyedStore
from clickenrich.sources.tables import read_table


log = logging.getLogger(__name__)


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# Snapshots and decoding ------------------------------------------------------

def distinct_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hit log as a clean snapshot, each hit once, written as a table."""
    (hits,) = _t(spark, tables_dir, "hits")
    out = os.path.join(job_dir(spark, "distinct_hits", tables_dir), "table")
    sinks.write_table(snapshots.distinct_hits(hits), out)
    return spark.read.parquet(out)


def current_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit states upserted into a current-visits table keyed by idvisit."""
    (visits,) = _t(spark, tables_dir, "visits")
    store = KeyedStore(job_dir(spark, "current_visits", tables_dir), "idvisit", order_by="visit_last_action_time")
    store.upsert(visits)
    return store.read(spark)


def visit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded visit state with the time span in which it was valid."""
    (visits,) = _t(spark, tables_dir, "visits")
    return sinks.merge_visit_history(spark, visits, job_dir(spark, "visit_history", tables_dir))


def hit_order_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits recorded as earlier than a lower-id hit of their visit (late extracts)."""
    (hits,) = _t(spark, tables_dir, "hits")
    return snapshots.hit_order_lateness(hits)


def decode_visitor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = _t(spark, tables_dir, "hits")
    return hits.select("idlink_va", visitor_id_text("idvisitor").alias("idvisitor")) \
        .dropDuplicates(["idlink_va"])


def _per_state(visits: DataFrame, value: F.Column, name: str) -> DataFrame:
    return snapshots.distinct_visit_states(
        visits.select("idvisit", "visit_last_action_time", value.alias(name)))


def fingerprint_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    (visits,) = _t(spark, tables_dir, "visits")
    return _per_state(visits, config_fingerprint("config_id"), "config_id")


def decode_ip_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    (visits,) = _t(spark, tables_dir, "visits")
    return _per_state(visits, ipv4_text("location_ip"), "location_ip")


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    (visits,) = _t(spark, tables_dir, "visits")
    return _per_state(visits, datetime_text_to_timestamp("visit_first_action_time"),
                      "visit_first_action_time")


def visitor_local_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    (visits,) = _t(spark, tables_dir, "visits")
    return _per_state(visits, time_of_day_text("visitor_localtime"), "visitor_localtime")


# Joins and look-ups ----------------------------------------------------------

def attach_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, visits = _t(spark, tables_dir, "hits", "visits")
    return enrich.attach_visit(hits, visits)


def hits_without_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, visits = _t(spark, tables_dir, "hits", "visits")
    return enrich.hits_without_visit(hits, visits)


def resolve_hit_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, actions = _t(spark, tables_dir, "hits", "actions")
    return lookups.resolve_hit_roles(snapshots.distinct_hits(hits), actions)


def resolve_visit_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits, actions = _t(spark, tables_dir, "visits", "actions")
    return lookups.resolve_visit_roles(snapshots.current_visits(visits), actions)


def dangling_action_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits, visits, actions = _t(spark, tables_dir, "hits", "visits", "actions")
    return lookups.dangling_action_keys(
        snapshots.distinct_hits(hits), snapshots.current_visits(visits, [r.key for r in VISIT_ROLES]), actions)


def enriched_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits, actions = _t(spark, tables_dir, "visits", "actions")
    return enrich.enriched_visits(visits, actions)


def enrich_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfill: every distinct hit as one 112-field document."""
    hits, visits, actions = _t(spark, tables_dir, "hits", "visits", "actions")
    return enrich.enrich_hits(hits, visits, actions)


# Behaviour -------------------------------------------------------------------

def recommend_next_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each page, the ten pages that most visits moved on to."""
    hits, actions = _t(spark, tables_dir, "hits", "actions")
    return behaviour.recommend_next_pages(hits, actions)


def label_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples for learning: each visit, and whether the visitor came back."""
    hits, visits = _t(spark, tables_dir, "hits", "visits")
    return returns.label_visits(hits, visits)


def predict_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that the visitor comes back within a week, for visits of
    the last two weeks. The model learns from visits whose outcome was known
    before those, and is saved in the job's folder beside its log loss."""
    (hits,) = _t(spark, tables_dir, "hits")
    out = job_dir(spark, "predict_returns", tables_dir)
    sinks.write_table(label_visits(spark, tables_dir), os.path.join(out, "labelled"))
    labelled = spark.read.parquet(os.path.join(out, "labelled"))
    start, end = hits.agg(F.min("server_time"), F.max("server_time")).first()
    model = None if end is None else predict.train_returns(
        labelled.where(F.col("ended") <= end - dt.timedelta(days=21)), start)
    if model is None:
        return spark.createDataFrame([], "idvisit long, returned boolean, score double")
    model.write().overwrite().save(os.path.join(out, "model"))
    # A model that was just trained still holds its session, which cannot be sent to tasks once it observes queries.
    scored = predict.score_returns(PipelineModel.load(os.path.join(out, "model")), labelled.where(F.col("started") > end - dt.timedelta(days=14)), start)
    quality = predict.log_loss(scored)
    log.info("%s scored visits with known outcome: log loss %.4f, %.4f by their share alone", *quality)
    sinks.write_table(spark.createDataFrame([quality], "visits long, log_loss double, plain_log_loss double"),
                      os.path.join(out, "quality"))
    return scored


def visitor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table for machine learning: one row per visitor."""
    hits, visits = _t(spark, tables_dir, "hits", "visits")
    return behaviour.visitor_features(hits, visits)


def link_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visitor id with the person it belongs to, found by shared logins."""
    hits, visits = _t(spark, tables_dir, "hits", "visits")
    out = os.path.join(job_dir(spark, "link_visitors", tables_dir), "people")
    with passing_tables(spark):
        sinks.write_table(people.link_visitors(hits, visits), out)
    return spark.read.parquet(out)


# Notifications ---------------------------------------------------------------

def parse_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    (n,) = _t(spark, tables_dir, "notifications")
    return notes.parse_notifications(n)


def reject_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable messages appended to a reject table, returned read back. A
    rerun adds only messages that the table does not hold yet."""
    (n,) = _t(spark, tables_dir, "notifications")
    out = os.path.join(job_dir(spark, "reject_notifications", tables_dir), "table")
    rejected = notes.reject_notifications(n)
    held = sinks.read_or_none(spark, out)
    if held is not None:
        rejected = rejected.join(held.select("msg_id"), "msg_id", "left_anti")
    sinks.write_table(rejected, out, mode="append")
    return spark.read.parquet(out)


def unmatched_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted messages that match no hit, kept in a replayable table."""
    n, hits = _t(spark, tables_dir, "notifications", "hits")
    out = os.path.join(job_dir(spark, "unmatched_notifications", tables_dir), "table")
    sinks.write_table(notes.unmatched_notifications(n, hits), out)
    return spark.read.parquet(out)


def match_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    n, hits = _t(spark, tables_dir, "notifications", "hits")
    return notes.match_hits(n, hits)


def lookup_hits_by_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    n, hits = _t(spark, tables_dir, "notifications", "hits")
    return notes.lookup_hits_by_uuid(n, hits)


def notification_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    n, hits = _t(spark, tables_dir, "notifications", "hits")
    return notes.notification_outcomes(n, hits)


def resent_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    (n,) = _t(spark, tables_dir, "notifications")
    return notes.resent_notifications(n)


def near_miss_uuids(spark: SparkSession, tables_dir: str) -> DataFrame:
    n, hits = _t(spark, tables_dir, "notifications", "hits")
    return notes.near_miss_uuids(n, hits)


def announcement_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    n, hits = _t(spark, tables_dir, "notifications", "hits")
    return notes.announcement_delay(n, hits)


def unannounced_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    n, hits = _t(spark, tables_dir, "notifications", "hits")
    return notes.unannounced_hits(n, hits)


def shared_uuid_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    (hits,) = _t(spark, tables_dir, "hits")
    return notes.shared_uuid_hits(hits)


# Documents -------------------------------------------------------------------

def _all(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return _t(spark, tables_dir, "notifications", "hits", "visits", "actions")


def batch_enrich_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay of the landed message log: one document per message and hit."""
    return batch.batch_enrich_notifications(*_all(spark, tables_dir))


def first_match_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch.first_match_documents(*_all(spark, tables_dir))


def string_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.string_documents(batch.batch_enrich_notifications(*_all(spark, tables_dir)),
                                    extra=("msg_id",))


def python_compat_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layouts.compat_documents(batch.first_match_documents(*_all(spark, tables_dir)),
                                    extra=("msg_id",))


def backfill_unannounced_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch.backfill_unannounced_documents(*_all(spark, tables_dir))


def notification_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch.notification_page_views(*_all(spark, tables_dir))


def archive_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched hit log saved as a folder partitioned by site and day."""
    hits, visits, actions = _t(spark, tables_dir, "hits", "visits", "actions")
    out = os.path.join(job_dir(spark, "archive_documents", tables_dir), "archive")
    sinks.archive_documents(enrich.enrich_hits(hits, visits, actions), out)
    return spark.read.parquet(out)


def publish_training_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training records (key, JSON value), written to a feed folder offline."""
    docs = batch.batch_enrich_notifications(*_all(spark, tables_dir))
    out = os.path.join(job_dir(spark, "publish_training_feed", tables_dir), "feed")
    sinks.publish_records(layouts.training_records(docs), sinks.FileFeed(out))
    return spark.read.schema("key string, value string").json(out)


def upsert_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents upserted into the file store by their stable id; running the
    job again (a replay) leaves each document stored once."""
    docs = batch.batch_enrich_notifications(*_all(spark, tables_dir))
    store = KeyedStore(job_dir(spark, "upsert_documents", tables_dir), "doc_id")
    store.upsert(docs.withColumn("doc_id", layouts.document_id("msg_id", "idlink_va")))
    return store.read(spark)


def incremental_enrich_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backfill run as the hit log grows: only hits not yet written get a
    document. Returns every document written so far."""
    hits, visits, actions = _t(spark, tables_dir, "hits", "visits", "actions")
    out = os.path.join(job_dir(spark, "incremental_enrich_hits", tables_dir), "documents")
    sinks.append_new_documents(spark, hits, visits, actions, out)
    return spark.read.parquet(out)
