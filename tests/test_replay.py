"""Replay of quarantined and unmatched messages: every document is stored once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickenrich.operators.notifications import match_hits, parse_notifications
from clickenrich.sources.tables import read_table
from clickenrich.streaming import jobs, replay
from conftest import tables


def _stored(spark, folders):
    store = spark.read.parquet(folders.store)
    assert store.count() == store.select("doc_id").distinct().count()
    return {(r.msg_id, r.idlink_va) for r in store.select("msg_id", "idlink_va").collect()}


def test_replays_complete_the_store(spark, scratch_dir, monkeypatch):
    d = tables("sf0.001")
    notes, hits = (read_table(spark, d, t) for t in ("notifications", "hits"))
    opener = jobs.parquet_tables(spark, d)
    folders = jobs.StreamFolders(os.path.join(scratch_dir, "out"))
    options = jobs.EnrichOptions(on_error="quarantine", keep_unmatched=True)
    half = notes.agg(F.expr("percentile_approx(msg_id, 0.5)")).first()[0]
    parts = [notes.where(F.col("msg_id") <= half), notes.where(F.col("msg_id") > half)]

    def down():
        raise RuntimeError("made-up outage")

    jobs.enrich_batch(parts[0], 0, down, folders, options)
    jobs.enrich_batch(parts[1], 1, opener, folders, options)
    want = {(r.msg_id, r.idlink_va) for r in match_hits(notes, hits).collect()}
    assert _stored(spark, folders) < want

    with monkeypatch.context() as m:  # a replay that stops after it has stored its documents
        m.setattr(replay, "write_table", lambda *_: down())
        with pytest.raises(RuntimeError):
            replay.replay_set_aside(spark, opener, folders)
    for _ in range(2):
        replay.replay_set_aside(spark, opener, folders)
        assert _stored(spark, folders) == want

    reasons = {r.msg_id: r.reason for r in parse_notifications(notes).collect()}
    matched = {m for m, _ in want}
    fates = {i: "rejected" if reasons[i] else "stored" if i in matched else "unmatched" for i in reasons}
    found = {r.msg_id: r for r in replay.ledger(spark, folders).collect()}
    assert set(found) == {i for i in reasons if i <= half or fates[i] == "unmatched"}
    for i, r in found.items():
        assert (r.cause, r.outcome) == ("failed_batch" if i <= half else "unmatched", fates[i])
        assert r.documents == sum(m == i for m, _ in want)
    rejected = spark.read.parquet(folders.rejects)
    assert {r.msg_id for r in rejected.collect()} == {i for i in found if fates[i] == "rejected"}


def test_a_repeated_batch_leaves_the_quarantine(spark, scratch_dir):
    d = tables("sf0.001")
    notes = read_table(spark, d, "notifications")
    folders = jobs.StreamFolders(os.path.join(scratch_dir, "out"))
    options = jobs.EnrichOptions(on_error="quarantine")

    def down():
        raise RuntimeError("made-up outage")

    jobs.enrich_batch(notes, 5, down, folders, options)
    assert replay.set_aside(spark, folders).count() == notes.count()
    jobs.enrich_batch(notes, 5, jobs.parquet_tables(spark, d), folders, options)
    assert replay.set_aside(spark, folders).count() == 0
    stored = _stored(spark, folders)
    replay.replay_set_aside(spark, jobs.parquet_tables(spark, d), folders)
    assert _stored(spark, folders) == stored
