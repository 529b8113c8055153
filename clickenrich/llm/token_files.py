"""Corpora as files of coded token ids.

Documents are dealt into shards by ascending doc_id. A shard is a list of
chunks of whole documents; a chunk holds their ids, range-coded in blocks that
can be checked and read on their own, beside the documents' ids and lengths.
Chunks are rows of a Parquet table, so shards are written and replaced as a
whole by Spark's commit protocol, on any store.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickenrich.llm import range_coder
from clickenrich.llm.text import shared

CHUNK_IDS = 4_000_000
END_ID = 0
FILE_SCHEMA = ("shard int, chunk int, n_ids long, doc_ids array<long>, lengths array<long>, coded binary")


class WordTokenizer:
    """A byte-level BPE tokenizer that looks up words it has met.

    Its pieces never reach across a single space, so a word with the space
    before it always has the same ids. Texts with other spacing, or with the
    string of an added token, are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.added = [a for a in added if a]
        starts = [i for t, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if t.startswith("Ġ")]
        self.starts_word = np.zeros(65536, bool)
        self.starts_word[starts] = True
        self.words: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint16)

    def _learn(self, words: set[str]) -> None:
        if len(self.words) > 1_000_000:
            self.words.clear()
        words = [w for w in words if w not in self.words]
        for at in range(0, len(words), 10_000):
            part = words[at:at + 10_000]
            ids = self._ids("".join(" " + w for w in part))
            cuts = np.append(np.flatnonzero(self.starts_word[ids]), len(ids)) * 2
            raw = ids.tobytes()
            self.words.update(zip(part, (raw[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 16-bit integers."""
        plain = [not (t.startswith(" ") or t.endswith(" ") or "  " in t or any(a in t for a in self.added))
                 for t in texts]
        parts = [t.split(" ") if p else [] for t, p in zip(texts, plain, strict=True)]
        words = {w for p in parts for w in p[1:]}
        if odd := {w for w in words if w[:1].isspace()}:  # other white space after a space may join it
            parts = [[] if odd.intersection(p) else p for p in parts]
        self._learn(words - odd)
        return [b"".join([self._ids(p[0]).tobytes(), *map(self.words.__getitem__, p[1:])]) if p
                else self._ids(t).tobytes() for t, p in zip(texts, parts, strict=True)]


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every text and write the coded ids, each document closed by
    ``END_ID``, in ascending order of doc_id. ``path`` must be new. A null text
    is an empty one; rows of equal doc_id follow each other by text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = shared(docs.sparkSession, f.read())
    end = np.array([END_ID], "<u2").tobytes()

    def chunk(number: int, ids: list[int], coded: list[bytes]) -> pa.RecordBatch:
        lengths = [len(c) // 2 for c in coded]
        all_ids = np.frombuffer(b"".join(coded), "<u2").astype(np.int64)
        row = (TaskContext.get().partitionId(), number, sum(lengths), ids, lengths, range_coder.encode(all_ids))
        types = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)],
                                          names=["shard", "chunk", "n_ids", "doc_ids", "lengths", "coded"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number, size = WordTokenizer(tokenizer()), 0, 0
        ids: list[int] = []
        coded: list[bytes] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for doc_id, found in zip(part.column(0).to_pylist(), words.encode(part.column(1).to_pylist()),
                                         strict=True):
                    ids.append(doc_id)
                    coded.append(found + end)
                    size += len(found) // 2 + 1
                    if size >= CHUNK_IDS:
                        yield chunk(number, ids, coded)
                        number, size, ids, coded = number + 1, 0, [], []
        if ids:
            yield chunk(number, ids, coded)

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text").mapInArrow(encode, FILE_SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens (with the end id)
    and ids_crc32 (of the ids as little-endian 32-bit integers) of every stored
    document. A damaged block fails the read."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = files.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    shards = sizes.select(F.col("shard").alias("s"), (F.sum("shard_ids").over(Window.orderBy("shard"))
                                                      - F.col("shard_ids")).alias("before_shard"))
    chunks = files.select("shard", "chunk", "n_ids").join(shards, F.col("shard") == F.col("s")).select(
        "shard", "chunk", (F.col("before_shard") - F.col("n_ids") + F.sum("n_ids").over(
            Window.partitionBy("shard").orderBy("chunk"))).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, number, doc_ids, lengths, coded = (c[row] for c in batch.columns)
                ids = range_coder.decode(coded.as_py()).astype("<u4")
                size = np.array(lengths.as_py(), np.int64)
                start = np.cumsum(size) - size
                check = [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(start, size, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.as_py()] * len(size), pa.int32()),
                     pa.array([number.as_py()] * len(size), pa.int32()), doc_ids.values, pa.array(start),
                     pa.array(size), pa.array(check, pa.int64())],
                    names=["shard", "chunk", "doc_id", "at", "n_tokens", "ids_crc32"])

    rows = files.select("shard", "chunk", "doc_ids", "lengths", "coded").mapInArrow(
        decode, "shard int, chunk int, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(chunks, ["shard", "chunk"]).select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
