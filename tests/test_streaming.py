"""Streams: exactly-once across restarts, equal to the batch jobs, and
failures kept aside without stopping the stream."""

from __future__ import annotations

import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from clickenrich.operators.notifications import reject_notifications
from clickenrich.plans.batch import batch_enrich_notifications
from clickenrich.sources.tables import read_table
from clickenrich.streaming import jobs
from conftest import tables
from oracle import normalized


def _message_folder(spark, root, parts=4):
    """The sf0.01 message log cut into ``parts`` files by message id, each in its own folder."""
    notes = read_table(spark, tables("sf0.01"), "notifications")
    ranked = notes.withColumn("part", F.ntile(parts).over(Window.orderBy("msg_id")))
    staged = os.path.join(root, "staged")
    ranked.repartition(1).write.partitionBy("part").parquet(staged)
    return notes, staged


def _drop_part(spark, staged, inbox, part):
    spark.read.parquet(os.path.join(staged, f"part={part}")).coalesce(1).write.parquet(
        os.path.join(inbox, f"part{part}"))


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_failed_batches_are_quarantined(spark, scratch_dir):
    notes = read_table(spark, tables("sf0.001"), "notifications")
    folders = jobs.StreamFolders(os.path.join(scratch_dir, "out"))

    def failing_tables():
        raise RuntimeError("source database unavailable")  # a made-up outage for the test

    jobs.enrich_batch(notes, 7, failing_tables, folders, jobs.EnrichOptions(on_error="quarantine"))
    report = spark.read.parquet(folders.totals).collect()
    assert [(r.batch_id, r.status) for r in report] == [(7, "quarantined")]
    assert "unavailable" in report[0].error
    assert spark.read.parquet(folders.quarantine).count() == notes.count()


def test_oversized_documents_go_to_dead_letter(spark, scratch_dir):
    d = tables("sf0.001")
    notes = read_table(spark, d, "notifications")
    folders = jobs.StreamFolders(os.path.join(scratch_dir, "out"))
    options = jobs.EnrichOptions(max_document_bytes=2500)
    jobs.enrich_batch(notes, 0, jobs.parquet_tables(spark, d), folders, options)
    stored = spark.read.parquet(folders.store).count()
    failed = spark.read.parquet(folders.dead_letter)
    total = batch_enrich_notifications(notes, *jobs.parquet_tables(spark, d)()).count()
    assert failed.count() > 0 and stored + failed.count() == total
    assert failed.where(~F.col("error").startswith("document exceeds")).count() == 0


def test_a_refused_document_does_not_stop_the_others(spark, scratch_dir):
    d = tables("sf0.001")
    notes = read_table(spark, d, "notifications")
    store = os.path.join(scratch_dir, "collection")
    os.mkdir(store)

    def connect():
        def insert(doc_id, document):
            if doc_id[0] in "07":
                raise ValueError("refused for the test")
            with open(os.path.join(store, doc_id), "w") as f:
                f.write(document)
        return insert

    folders = jobs.StreamFolders(os.path.join(scratch_dir, "out"))
    jobs.enrich_batch(notes, 0, jobs.parquet_tables(spark, d), folders, jobs.EnrichOptions(insert=connect, feed=True))
    want = {r.doc_id: r for r in jobs.build_documents(
        notes, *jobs.parquet_tables(spark, d)(), jobs.EnrichOptions()).select("doc_id", "idlink_va").collect()}
    failed = {r.doc_id: r for r in spark.read.parquet(folders.dead_letter).collect()}
    assert set(failed) == {i for i in want if i[0] in "07"} and set(os.listdir(store)) == set(want) - set(failed)
    for i, r in failed.items():
        assert r.error == "ValueError: refused for the test" and json.loads(r.document)["idlink_va"] == want[i].idlink_va
    assert spark.read.parquet(folders.receipts).count() == len(want) - len(failed) == spark.read.parquet(folders.feed).count()
    report = spark.read.parquet(folders.totals).first()
    assert (report.documents, report.failed) == (len(want) - len(failed), len(failed))


def test_a_failed_batch_leaves_nothing_and_can_be_replayed(spark, scratch_dir, monkeypatch):
    d = tables("sf0.001")
    notes = read_table(spark, d, "notifications")
    opener = jobs.parquet_tables(spark, d)
    folders = jobs.StreamFolders(os.path.join(scratch_dir, "out"))
    options = jobs.EnrichOptions(feed=True, on_error="quarantine")

    def fails(*_):
        raise RuntimeError("made-up failure after the store was written")

    with monkeypatch.context() as m:
        m.setattr(jobs.layouts, "training_records", fails)
        jobs.enrich_batch(notes, 3, opener, folders, options)
    assert not os.path.exists(os.path.join(folders.store, "batch_id=3"))
    again = spark.read.parquet(folders.quarantine).select(*notes.columns)
    jobs.enrich_batch(again, 4, opener, folders, options)
    store = spark.read.parquet(folders.store)
    assert store.count() == store.select("doc_id").distinct().count() \
        == batch_enrich_notifications(notes, *opener()).count()


def test_a_batch_adds_one_small_file_per_site_and_day(spark, scratch_dir):
    d = tables("sf0.001")
    folders = jobs.StreamFolders(os.path.join(scratch_dir, "out"))
    jobs.enrich_batch(read_table(spark, d, "notifications"), 0, jobs.parquet_tables(spark, d), folders,
                      jobs.EnrichOptions(archive=True))
    files = spark.read.parquet(folders.archive).groupBy("idsite", "event_date").agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("files"))
    assert files.agg(F.max("files")).first()[0] == 1


def test_documents_of_an_archive_stream_are_written_once(spark, scratch_dir):
    d = tables("sf0.001")
    notes, opener = read_table(spark, d, "notifications"), jobs.parquet_tables(spark, d)
    folders = jobs.StreamFolders(os.path.join(scratch_dir, "out"))
    for _ in range(2):  # a repeated batch replaces what it had written
        jobs.enrich_batch(notes, 0, opener, folders, jobs.EnrichOptions(archive_only=True, feed=True))
    want = batch_enrich_notifications(notes, *opener())
    assert not os.path.exists(folders.store)
    assert normalized(spark.read.parquet(folders.archive).select(*want.columns).collect()) == normalized(want.collect())
    stored = spark.read.parquet(folders.receipts).select("msg_id", "idlink_va")
    assert normalized(stored.collect()) == normalized(want.select("msg_id", "idlink_va").collect())
    report = spark.read.parquet(folders.totals).first()
    assert (report.documents, report.failed) == (want.count(), 0) and spark.read.parquet(folders.feed).count() == want.count()
