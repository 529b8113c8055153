"""Structured Streaming jobs over the notification stream.

Side outputs that need only the message (landing, rejects) and the one that
needs a fixed hit table (unmatched messages) are plain streaming queries
into file sinks: the sink's commit log and the checkpoint make them
exactly-once across stops and restarts.

The enrichment runs in ``foreachBatch``: for each micro-batch the log
tables are opened again (so the batch sees them as they are now) and pruned
to the batch's keys before the joins. With keyed copies of the tables
(``KeyedTables``) a small batch reads only the files that hold its keys; whole
snapshots suit runs that catch up on a large part of the log. Every write of a batch goes to that
batch's own folder (``batch_id=N``), which it overwrites, so
a batch that is replayed after a failure replaces its own output instead of
adding to it: the store, the receipts, the archive and the feed each hold
every document once.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickenrich.operators import documents as layouts
from clickenrich.operators.lookups import AUTO, BROADCAST
from clickenrich.operators.notifications import accepted_notifications, reject_notifications
from clickenrich.plans import batch as plans
from clickenrich.session import passing_tables, written
from clickenrich.sources import sinks
from clickenrich.sources.tables import read_table
from clickenrich.streaming.keyed_tables import TablesByKey, planned_for_few_rows

log = logging.getLogger(__name__)

TablesOpener = Callable[[], tuple[DataFrame, DataFrame, DataFrame]] | TablesByKey


def parquet_tables(spark: SparkSession, tables_dir: str) -> TablesOpener:
    """Opens hits, visits and actions from their Parquet snapshots, anew at
    every call, so each micro-batch sees files added since the last one."""
    def open_tables() -> tuple[DataFrame, DataFrame, DataFrame]:
        return tuple(read_table(spark, tables_dir, n) for n in ("hits", "visits", "actions"))
    return open_tables


@dataclass(frozen=True)
class StreamFolders:
    """Output folders of one enrichment stream under ``root``."""

    root: str

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "_checkpoints", name)

    @property
    def store(self) -> str:
        return os.path.join(self.root, "store")

    @property
    def receipts(self) -> str:
        return os.path.join(self.root, "receipts")

    @property
    def totals(self) -> str:
        return os.path.join(self.root, "totals")

    @property
    def dead_letter(self) -> str:
        return os.path.join(self.root, "dead_letter")

    @property
    def inserts(self) -> str:
        return os.path.join(self.root, "inserts")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def unmatched(self) -> str:
        return os.path.join(self.root, "unmatched")

    @property
    def pairs(self) -> str:
        return os.path.join(self.root, "pairs")

    @property
    def rejects(self) -> str:
        return os.path.join(self.root, "rejects")

    @property
    def ledger(self) -> str:
        return os.path.join(self.root, "ledger")

    @property
    def archive(self) -> str:
        return os.path.join(self.root, "archive")

    @property
    def feed(self) -> str:
        return os.path.join(self.root, "feed")


def _start(df: DataFrame, path: str, checkpoint: str, available_now: bool,
           processing_time: str, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def land_notifications(stream: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                       processing_time: str = "1 second") -> StreamingQuery:
    """Append every raw message, unchanged, to the table at ``table``."""
    return _start(stream, table, checkpoint, available_now, processing_time)


def stream_reject_notifications(stream: DataFrame, table: str, checkpoint: str,
                                available_now: bool = False,
                                processing_time: str = "1 second") -> StreamingQuery:
    """Append unusable messages with their reason as they arrive."""
    return _start(reject_notifications(stream), table, checkpoint, available_now, processing_time)


def stream_unmatched_notifications(stream: DataFrame, hits: DataFrame, table: str, checkpoint: str,
                                   available_now: bool = False,
                                   processing_time: str = "1 second") -> StreamingQuery:
    """Append accepted messages that match no hit of the (fixed) hit table."""
    from clickenrich.operators.notifications import unmatched_notifications

    return _start(unmatched_notifications(stream, hits), table, checkpoint, available_now, processing_time)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = (),
                compression: str = "snappy") -> None:
    """Replace the batch's own folder, also when there is nothing to write now."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(
        _batch_folder(path, batch_id), compression=compression)


def _batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _take_back(spark: SparkSession, paths: list[str], batch_id: int) -> None:
    """Remove what a failed batch has just written."""
    for path in paths:
        folder = spark._jvm.org.apache.hadoop.fs.Path(_batch_folder(path, batch_id))
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@dataclass(frozen=True)
class EnrichOptions:
    """What the enrichment stream writes.

    ``match``: ``"all"`` (a document per matching hit) or ``"first"`` (one
    per message, its lowest hit id). ``layout``: ``"typed"``, ``"string"``
    (all-text) or ``"compat"`` (first-writer names). ``live``: take the visit
    state recorded when the message arrived. ``on_error``: ``"fail"`` stops
    the stream on a failed batch (it is retried from the checkpoint on
    restart); ``"quarantine"`` keeps the batch's raw messages and the error
    and goes on. ``keep_unmatched`` sets accepted messages without a hit aside
    for a replay. ``archive`` and ``feed`` add the archive folder and the
    training feed as further outputs of every batch. ``archive_only`` makes the
    archive the place of the documents, instead of the store folder, so that each is written once. ``document_store``
    sends the documents to a document collection instead of the store folder;
    ``insert`` does so one by one (see ``sinks.insert_each``), so that a refused
    document is set aside with its error and the others are stored.
    ``max_document_bytes`` is the limit of a store that refuses larger ones;
    files take documents of any size.
    """

    match: str = "all"
    layout: str = "typed"
    live: bool = False
    on_error: str = "fail"
    keep_unmatched: bool = False
    archive: bool = False
    archive_only: bool = False
    feed: bool = False
    max_document_bytes: int | None = None
    document_store: sinks.DocumentCollection | None = None
    insert: Callable[[], sinks.Insert] | None = None

    def __post_init__(self) -> None:
        if self.archive_only and (self.archive or self.document_store is not None or self.insert is not None):
            raise ValueError("archive_only leaves no other place for the documents")


def build_documents(messages: DataFrame, hits: DataFrame, visits: DataFrame, actions: DataFrame,
                    options: EnrichOptions, pruned: bool = False) -> DataFrame:
    """Documents of a batch of messages, typed, with ``msg_id`` and ``doc_id``.
    ``pruned``: the tables hold little but what the messages need."""
    strategy = BROADCAST if pruned else AUTO
    if options.live:
        docs = plans.live_lookup_documents(messages, hits, visits, actions, strategy).drop("visit_state_time")
    elif options.match == "first":
        docs = plans.first_match_documents(messages, hits, visits, actions, strategy, prune=not pruned)
    else:
        docs = plans.batch_enrich_notifications(messages, hits, visits, actions, strategy, prune=not pruned)
    return docs.withColumn("doc_id", layouts.document_id("msg_id", "idlink_va"))


def lay_out(docs: DataFrame, layout: str) -> DataFrame:
    extra = ("msg_id", "doc_id")
    if layout == "string":
        return layouts.string_documents(docs, extra=extra, original_names=True)
    if layout == "compat":
        return layouts.compat_documents(docs, extra=extra)
    return layouts.typed_documents(docs, extra=extra)


def _as_json(docs: DataFrame) -> Column:
    return F.to_json(F.struct(*docs.columns))


def split_failed_documents(docs: DataFrame, max_bytes: int | None,
                           seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """``(good, failed)``: a document fails when it cannot be stored (no hit
    id, no store id, or larger than ``max_bytes`` as JSON); failed rows keep
    their ids, the whole ``document`` as JSON and an ``error`` text. Reading
    ``good`` lets ``seen`` count the ``stored`` and the ``failed`` ones."""
    document = _as_json(docs)
    checked = docs if max_bytes is None else docs.withColumn("__bytes", F.octet_length(document))
    too_large = F.lit(False) if max_bytes is None else F.col("__bytes") > F.lit(max_bytes)
    error = (
        F.when(F.col("idlink_va").isNull(), F.lit("document has no hit id"))
        .when(F.col("doc_id").isNull(), F.lit("document has no store id"))
        .when(too_large, F.concat(F.lit("document exceeds "), F.lit(str(max_bytes)),
                                                F.lit(" bytes")))
    )
    counted = checked if seen is None else checked.observe(
        seen, F.count_if(error.isNull()).alias("stored"), F.count(error).alias("failed"))
    good = counted.where(error.isNull()).select(*docs.columns)
    failed = checked.where(error.isNotNull()).select(
        "msg_id", "idlink_va", "doc_id", document.alias("document"), error.alias("error"))
    return good, failed


def enrich_batch(batch: DataFrame, batch_id: int, open_tables: TablesOpener, folders: StreamFolders,
                 options: EnrichOptions) -> None:
    """Process one micro-batch: documents to the store, failed documents to
    the dead-letter folder, then receipts and the batch's totals. A batch that
    was quarantined and now succeeds leaves the quarantine."""
    spark = batch.sparkSession
    # On disk, so that a large batch leaves the memory to the joins.
    messages = batch.persist(StorageLevel.DISK_ONLY)
    outputs = [folders.store, folders.dead_letter, folders.receipts, folders.archive, folders.feed, folders.unmatched]
    try:
        try:
            few = False
            if isinstance(open_tables, TablesByKey):
                with planned_for_few_rows(spark):  # to look up a bounded number of keys
                    *tables, few = open_tables.open(messages)
            else:
                tables = open_tables()
            with planned_for_few_rows(spark) if few else nullcontext(), passing_tables(spark):
                docs = lay_out(build_documents(messages, *tables, options, pruned=few), options.layout)
                stored, failed = _write_outputs(docs, batch_id, folders, options)
                if options.keep_unmatched:
                    accepted = accepted_notifications(messages, keep=tuple(c for c in messages.columns if c != "msg_id"))
                    for path in (folders.receipts, folders.dead_letter) if failed else (folders.receipts,):
                        accepted = accepted.join(spark.read.parquet(_batch_folder(path, batch_id)), "msg_id", "left_anti")
                    write_batch(accepted.select(*messages.columns), folders.unmatched, batch_id)
                if _exists(spark, _batch_folder(folders.quarantine, batch_id)):
                    write_batch(_quarantined(messages, None).limit(0), folders.quarantine, batch_id)
                _report(spark, folders, batch_id, "ok", messages.count(), stored, failed, None)
            log.info("batch %s: %s documents stored, %s failed", batch_id, stored, failed)
        except Exception as e:
            if options.on_error != "quarantine":
                raise
            log.error("batch %s failed and is quarantined: %s", batch_id, e)
            _take_back(spark, outputs, batch_id)
            write_batch(_quarantined(messages, str(e)), folders.quarantine, batch_id)
            _report(spark, folders, batch_id, "quarantined", messages.count(), 0, 0, str(e))
    finally:
        messages.unpersist()


def _quarantined(messages: DataFrame, error: str | None) -> DataFrame:
    return messages.withColumn("error", F.lit(error).cast("string"))


def _write_outputs(docs: DataFrame, batch_id: int, folders: StreamFolders, options: EnrichOptions) -> tuple[int, int]:
    """Write all outputs of a batch; returns how many documents were stored and
    how many failed.

    Documents are built once, on their way to the store (or to the archive, if
    that takes its place), and the other outputs read them there. If they go elsewhere or some may be too large, they are
    stored aside first, unless nothing but their ids is needed afterwards."""
    spark, more = docs.sparkSession, options.archive or options.feed
    home = folders.archive if options.archive_only else folders.store
    if options.max_document_bytes is not None or more and options.insert is not None \
            or options.insert is None and options.document_store is not None:
        docs = written(docs, "documents")
    seen = Observation(f"batch_{batch_id}")
    observed, _ = split_failed_documents(docs, options.max_document_bytes, seen)
    if options.insert is not None:
        write_batch(sinks.insert_each(observed, options.insert), folders.inserts, batch_id)
    elif options.document_store is not None:
        sinks.write_documents(observed, options.document_store)
    elif options.archive_only:
        write_batch(sinks.by_site_and_day(observed), home, batch_id, ("idsite", "event_date"))
    else:
        write_batch(observed, home, batch_id)
    counts = seen.get
    good, failed = split_failed_documents(docs, options.max_document_bytes)
    ids = ("msg_id", "idlink_va", "doc_id")
    if options.insert is not None:
        inserted = spark.read.parquet(_batch_folder(folders.inserts, batch_id))
        refused = inserted.where("error is not null")
        n = refused.count()
        # Set aside like the others, without null fields.
        refused = refused.withColumn("document", F.to_json(F.from_json("document", docs.schema)))
        failed = failed.union(refused.select(*failed.columns)) if counts["failed"] else refused.select(*failed.columns)
        counts = {"stored": counts["stored"] - n, "failed": counts["failed"] + n}
        receipts = inserted.where("error is null").select(*ids)
        good = good.join(refused, "doc_id", "left_anti")
    else:
        if options.document_store is None:
            good = spark.read.schema(good.schema).parquet(_batch_folder(home, batch_id))
        receipts = good.select(*ids)
    if counts["failed"] or _exists(spark, _batch_folder(folders.dead_letter, batch_id)):
        write_batch(failed, folders.dead_letter, batch_id)
    write_batch(receipts, folders.receipts, batch_id)
    if options.archive:
        write_batch(sinks.by_site_and_day(good), folders.archive, batch_id, ("idsite", "event_date"))
    if options.feed:
        # Every record repeats the names of all fields.
        write_batch(layouts.training_records(good), folders.feed, batch_id, compression="zstd")
    return counts["stored"], counts["failed"]


def _report(spark: SparkSession, folders: StreamFolders, batch_id: int, status: str, messages: int,
            documents: int, failed: int, error: str | None) -> None:
    row = spark.createDataFrame(
        [(status, messages, documents, failed, error)],
        "status string, messages bigint, documents bigint, failed bigint, error string",
    )
    write_batch(row, folders.totals, batch_id)


def stream_enrich_documents(stream: DataFrame, open_tables: TablesOpener, folders: StreamFolders,
                            options: EnrichOptions = EnrichOptions(), available_now: bool = False,
                            processing_time: str = "1 second") -> StreamingQuery:
    """The main job: enrich the notification stream continuously."""
    w = stream.writeStream.option("checkpointLocation", folders.checkpoint("enrich")).foreachBatch(
        lambda df, batch_id: enrich_batch(df, batch_id, open_tables, folders, options))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()

