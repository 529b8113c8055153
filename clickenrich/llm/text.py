"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickenrich.session import shared_dir

T = TypeVar("T")

#: White space between words, as a Java regex class body.
SPACE = r"\x20\x09-\x0D"
#: Words of letters and digits: everything but ASCII punctuation, space and
#: capitals (texts are lower-cased first).
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: ``bytes.translate`` table that lower-cases A-Z and blanks whatever cannot
#: stand in a plain word, so that ``split()`` yields the plain words.
PLAIN_TABLE = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256))
#: ``bytes.translate`` table that lower-cases A-Z and nothing else.
LOWER_TABLE = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does the same but for two letters whose
    lower case is ASCII; texts that hold those take the slower way."""
    odd = text.contains("İ") | text.contains("K")
    return F.when(odd, F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) \
        .otherwise(F.lower(text))


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read back: they
    are computed once and survive lost executors."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        folder = shared_dir(spark)
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def map_texts(docs: DataFrame, schema: str, compute: Callable[[list[str]], dict[str, list]],
              keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``keep`` columns beside new columns computed from whole texts.

    ``compute`` gets the texts of up to 1,000 rows, null as empty text, and
    returns a list per column of ``schema``, with one value for each text.
    """
    narrow = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    result = StructType(narrow.schema.fields[:-1] + StructType.fromDDL(schema).fields)
    arrow = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                new = compute(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(i).cast(f.type) if i < len(keep) else pa.array(new[f.name], type=f.type)
                     for i, f in enumerate(arrow)], schema=arrow)

    return narrow.mapInArrow(run, result)


def drawn(rows: DataFrame, most: int, keys: tuple[str, ...], ties: tuple[str, ...] = ()) -> DataFrame:
    """Up to ``most`` rows with the lowest hashes of ``keys``, the same at every run.

    Of a large table, only rows below a limit that some ``2 * most`` of them pass
    are put in order, so that not every task sends ``most`` rows to a single one."""
    drawn_by = F.xxhash64(*keys)
    share = (2 * most + 100) / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(drawn_by < int(-2**63 + share * 2**64))
    return rows.orderBy(drawn_by, *keys, *ties).limit(most)


def shared(spark: SparkSession, value: T) -> Callable[[], T]:
    """A broadcast of any object of this package, read once per task."""
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    held: list[T] = []

    def get() -> T:
        if not held:
            held.append(cloudpickle.loads(sent.value))
        return held[0]

    return get


def without(docs: DataFrame, rejected: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose key is not among those of ``rejected``; a
    null key is never rejected."""
    gone = rejected.select(F.col(key).alias("_gone"))
    return docs.join(gone, F.col(key) == F.col("_gone"), "left_anti")
