"""Where documents and side tables go: tables, the archive, the training feed,
the visit history and document collections.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickenrich.operators.snapshots import distinct_hits, distinct_visit_states, with_valid_to
from clickenrich.schema import VISITS_SCHEMA

BUCKET = "bucket"
DEFAULT_BUCKETS = 64


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def _with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return df.withColumn(BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int"))


def merge_visit_history(spark: SparkSession, visits: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merge visit states into the history table at ``path`` and return it: every
    state once, with the time span in which it was valid. A state that arrives
    late splits the span it falls into. Only buckets with new states are
    rewritten, so merging an extract again changes nothing."""
    key, cols = ["idvisit", "visit_last_action_time"], VISITS_SCHEMA.names
    new = _with_bucket(distinct_visit_states(visits.select(cols)), "idvisit", buckets)
    held = read_or_none(spark, path)
    if held is not None:
        new = new.join(held.select(*key), key, "left_anti").checkpoint(eager=True)
        new = new.unionByName(held.drop("valid_to").join(new.select(BUCKET).distinct(), BUCKET, "left_semi"))
    # The table is read while it is written, hence the checkpoint.
    merged = with_valid_to(new)
    merged = merged if held is None else merged.checkpoint(eager=True)
    merged.sortWithinPartitions(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(BUCKET).parquet(path)
    return spark.read.parquet(path).select(*cols, "valid_to")


def by_site_and_day(docs: DataFrame) -> DataFrame:
    """Documents with their ``event_date``, those of a site and day in as few
    tasks as their size needs."""
    return docs.withColumn("event_date", F.to_date("server_time")).hint("rebalance", "idsite", "event_date")


def archive_documents(docs: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write documents to ``path`` partitioned by ``idsite`` and ``event_date``.

    Rows are dealt to writers by site and day. Adaptive execution splits a
    dominant site's day over as many tasks as its size needs and lets one task
    write several small days, one file each. No file has more than
    ``rows_per_file`` rows. Rewriting a day replaces only that day's folders.
    """
    (
        by_site_and_day(docs)
        .sortWithinPartitions("idsite", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", str(rows_per_file))
        .partitionBy("idsite", "event_date")
        .parquet(path)
    )


@dataclass(frozen=True)
class FileFeed:
    """Training records as compressed JSON lines in a folder (offline stand-in for
    the topic). Every record repeats the names of all fields."""

    path: str


@dataclass(frozen=True)
class KafkaFeed:
    """Training records sent to a Kafka topic through Spark's Kafka sink."""

    bootstrap_servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)


def publish_records(records: DataFrame, feed: FileFeed | KafkaFeed, mode: str = "overwrite") -> None:
    """Send ``(key, value)`` records to the feed."""
    if isinstance(feed, KafkaFeed):
        w = records.write.format("kafka").option("kafka.bootstrap.servers", feed.bootstrap_servers) \
            .option("topic", feed.topic)
        for k, v in feed.options.items():
            w = w.option(k, v)
        w.save()
        return
    records.write.mode(mode).option("compression", "gzip").json(feed.path)


@dataclass(frozen=True)
class DocumentCollection:
    """A document-store collection written through Spark's MongoDB connector.

    Documents are written with ``_id`` set to their stable ``doc_id`` and the
    ``replace`` operation, so a replayed batch overwrites its documents
    instead of adding copies."""

    connection_uri: str
    database: str
    collection: str
    options: Mapping[str, str] = field(default_factory=dict)


def write_documents(docs: DataFrame, target: DocumentCollection) -> None:
    """Upsert documents (which carry ``doc_id``) into a document collection."""
    w = (
        docs.withColumn("_id", F.col("doc_id"))
        .write.format("mongodb")
        .mode("append")
        .option("connection.uri", target.connection_uri)
        .option("database", target.database)
        .option("collection", target.collection)
        .option("operationType", "replace")
        .option("idFieldList", "_id")
        .option("ignoreNullValues", "false")
    )
    for k, v in target.options.items():
        w = w.option(k, v)
    w.save()


Insert = Callable[[str, str], None]


def insert_each(docs: DataFrame, connect: Callable[[], Insert]) -> DataFrame:
    """Insert documents one by one, and go on when one is refused.

    ``connect`` is called once in each task and returns the function that
    inserts a document, given its ``doc_id`` and its JSON text. Returns
    ``msg_id``, ``idlink_va``, ``doc_id``, and for refused documents their JSON
    text as ``document`` and the ``error``; both are null for stored ones. Write this
    result down before using it: every reading inserts. A task that is repeated
    inserts again too, so the store should replace documents of equal id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insert = connect()
        for batch in batches:
            refused, errors = [], []
            for doc_id, document in zip(batch.column(2), batch.column(3), strict=True):
                text = document.as_py()
                try:
                    insert(doc_id.as_py(), text)
                    refused.append(None)
                    errors.append(None)
                except Exception as e:  # whatever the store's client raises belongs to this document
                    refused.append(text)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(refused, pa.string()), pa.array(errors, pa.string())],
                                             names=["msg_id", "idlink_va", "doc_id", "document", "error"])

    document = F.to_json(F.struct(*docs.columns), {"ignoreNullFields": "false"})
    return docs.select("msg_id", "idlink_va", "doc_id", document).mapInArrow(
        run, "msg_id long, idlink_va long, doc_id string, document string, error string")


def append_new_documents(spark: SparkSession, hits: DataFrame, visits: DataFrame, actions: DataFrame,
                         path: str) -> None:
    """Append documents for the hits that have none at ``path`` yet.

    Only the id column of the written documents is read to find them. Before
    the first ones, no hit has to be looked for."""
    from clickenrich.operators.enrich import enrich_hits
    from clickenrich.plans.batch import documents_for_hits

    written = read_or_none(spark, path)
    if written is None:
        docs = enrich_hits(hits, visits, actions)
    else:
        ids = hits.select("idlink_va").join(written.select("idlink_va"), "idlink_va", "left_anti")
        docs = documents_for_hits(ids, hits, visits, actions)
    docs.write.mode("append").parquet(path)
