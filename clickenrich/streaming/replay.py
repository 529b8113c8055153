"""Replay of the messages that an enrichment stream has set aside.

Two sorts of messages wait: those of quarantined batches, and accepted ones
that matched no hit (with ``EnrichOptions(keep_unmatched=True)``). A replay
enriches all of them as one more batch, with a negative number. A ledger then
says what became of each message; only unmatched ones wait on. The ledger is
written last, and a replay that stopped before is repeated under its old
number, where it replaces what it had written.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickenrich.operators.notifications import parse_notifications
from clickenrich.schema import NOTIFICATIONS_SCHEMA
from clickenrich.sources.sinks import read_or_none, write_table
from clickenrich.streaming.jobs import EnrichOptions, StreamFolders, TablesOpener, enrich_batch

FAILED_BATCH, UNMATCHED, STORED, REJECTED = "failed_batch", "unmatched", "stored", "rejected"


def set_aside(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """All messages ever set aside, as they came, with their ``cause``."""
    found = spark.createDataFrame([], NOTIFICATIONS_SCHEMA).withColumn("cause", F.lit(""))
    for path, cause in ((folders.quarantine, FAILED_BATCH), (folders.unmatched, UNMATCHED)):
        messages = read_or_none(spark, path)
        if messages is not None:
            found = found.union(messages.where(F.col("batch_id") >= 0).select(
                *NOTIFICATIONS_SCHEMA.names, F.lit(cause)))
    return found


def ledger(spark: SparkSession, folders: StreamFolders) -> DataFrame | None:
    """msg_id, cause, outcome and documents of every message that was replayed,
    as its last replay left it."""
    entries = read_or_none(spark, folders.ledger)
    if entries is None:
        return None
    last = F.max_by(F.struct("cause", "outcome", "documents"), "replay").alias("last")
    return entries.groupBy("msg_id").agg(last).select("msg_id", "last.*")


def replay_set_aside(spark: SparkSession, open_tables: TablesOpener, folders: StreamFolders,
                     options: EnrichOptions = EnrichOptions()) -> None:
    """Enrich the messages that wait and enter the outcome in the ledger.
    Messages that cannot be used go to the reject table."""
    waiting, known = set_aside(spark, folders), ledger(spark, folders)
    number = 0
    if known is not None:
        number = read_or_none(spark, folders.ledger).agg(F.max("replay")).first()[0] + 1
        waiting = waiting.join(known.where(F.col("outcome") != UNMATCHED), "msg_id", "left_anti")
    if waiting.isEmpty():
        return
    batch = f"batch_id={-1 - number}"
    enrich_batch(waiting.select(*NOTIFICATIONS_SCHEMA.names), -1 - number, open_tables, folders,
                 replace(options, on_error="fail", keep_unmatched=False))
    stored = spark.read.parquet(f"{folders.receipts}/{batch}").groupBy("msg_id").agg(F.count("*").alias("documents"))
    parsed = parse_notifications(waiting, keep=("value", "cause"))
    write_table(parsed.where("reason is not null").select("msg_id", "value", "reason"), f"{folders.rejects}/{batch}")
    outcome = F.when(F.col("reason").isNotNull(), REJECTED).when(F.col("documents") > 0, STORED).otherwise(UNMATCHED)
    write_table(parsed.join(stored, "msg_id", "left").select(
        "msg_id", "cause", outcome.alias("outcome"), F.coalesce("documents", F.lit(0)).cast("long").alias("documents")),
        f"{folders.ledger}/replay={number}")
