"""Matching of two streams: messages wait for hits that are recorded after them.

Notifications and hits are both read as streams. A message pairs with every hit
that carries its uuid and was recorded before it or within the wait. The join
keeps both sides as state, so it does not matter which of them arrives first or
how late. A ``lateness`` bounds that state: rows that arrive later than that
behind the newest of their stream may then find their partner gone.

Whether a message stays alone is known once its wait is over and the hits of
that time have been read; it is then given up and kept for a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickenrich.operators.notifications import accepted_notifications
from clickenrich.plans.batch import documents_of_matches
from clickenrich.session import passing_tables
from clickenrich.sources.sinks import read_or_none, write_table
from clickenrich.streaming.jobs import StreamFolders, TablesOpener, write_batch

WAIT = "60 seconds"


def pair_streams(messages: DataFrame, hits: DataFrame, wait: str = WAIT, lateness: str | None = None) -> DataFrame:
    """``msg_id``, ``idlink_va``, ``uuid`` and ``waited`` (the hit was recorded
    after the message) for each message and distinct hit that match."""
    accepted = accepted_notifications(messages)
    known = hits.where(F.col("kafka_push_uuid").isNotNull()).select("idlink_va", "kafka_push_uuid", "server_time")
    if lateness is not None:
        accepted = accepted.withWatermark("received_at", lateness)
        known = known.withWatermark("server_time", lateness)
    in_time = F.col("server_time") <= F.col("received_at") + F.expr(f"interval {wait}")
    distinct = known.dropDuplicates(["idlink_va"] if lateness is None else ["idlink_va", "server_time"])
    return accepted.join(distinct, (F.col("uuid") == F.col("kafka_push_uuid")) & in_time).select(
        "msg_id", "idlink_va", "uuid", (F.col("server_time") > F.col("received_at")).alias("waited"))


def stream_await_hits(messages: DataFrame, hits: DataFrame, open_tables: TablesOpener, folders: StreamFolders,
                      lateness: str | None = None, available_now: bool = False,
                      processing_time: str = "1 second") -> StreamingQuery:
    """Write the pairs and a document for each of them. A batch that is
    repeated after a stop replaces what it had written."""
    def store(pairs: DataFrame, batch_id: int) -> None:
        pairs.persist()
        try:
            with passing_tables(pairs.sparkSession):
                write_batch(documents_of_matches(pairs.select("msg_id", "idlink_va"), *open_tables()), folders.store, batch_id)
            write_batch(pairs, folders.pairs, batch_id)
        finally:
            pairs.unpersist()

    writer = pair_streams(messages, hits, lateness=lateness).writeStream.foreachBatch(store).option(
        "checkpointLocation", folders.checkpoint("await_hits"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def give_up(spark: SparkSession, messages: DataFrame, folders: StreamFolders) -> DataFrame:
    """Keep the accepted ones among ``messages`` that have no pair, as they
    came, and return them with their uuid. Call it for messages whose wait is
    over, when all hits of that time have been read."""
    pairs = read_or_none(spark, folders.pairs)
    alone = accepted_notifications(messages, keep=tuple(c for c in messages.columns if c != "msg_id"))
    if pairs is not None:
        alone = alone.join(pairs, "msg_id", "left_anti")
    write_table(alone, folders.unmatched)
    return spark.read.schema(alone.schema).parquet(folders.unmatched)
