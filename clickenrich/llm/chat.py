"""Conversations for chat training out of reply trees.

Messages name the message they answer. Every way from a root to a leaf is a
conversation; ways are ranked by their messages' scores, and each chosen one
becomes one formatted text with a loss mask over the assistant's words.

Ways are found by self-joins whose reach doubles each time, so their number
grows with the logarithm of the deepest reply.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickenrich.llm.text import cut_lineage

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: Control strings of chat templates start with one of the last two.
ESCAPED = re.compile(r"[\\<\[]")


def escape(text: str) -> str:
    """Put a backslash after every backslash, ``<`` and ``[``, which breaks up
    all control strings."""
    return ESCAPED.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([\\<\[])\\", r"\1", text)


def chains(conversations: DataFrame) -> DataFrame:
    """A table of conv_id, turn, role and text as reply trees without branches:
    tree_id, message_id, parent_id, role, text and score. Rows of equal turn
    follow each other by role and text; null texts and roles are empty."""
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]) \
        .withColumn("n", F.row_number().over(in_order)).select(
            F.col("conv_id").alias("tree_id"), F.struct("conv_id", "n").alias("message_id"),
            F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent_id"),
            "role", "text", F.lit(0.0).alias("score"))


def branches(messages: DataFrame) -> DataFrame:
    """leaf, message_id and up (steps from the leaf) for all messages on the
    way from each leaf to its root.

    A message whose parent is missing from the table is a root. Messages that
    answer each other in a ring, and replies to those, belong to no way.
    """
    known = messages.select(F.col("message_id").alias("parent_id"))
    jump = cut_lineage(messages.select("message_id", "parent_id").join(known, "parent_id", "left_semi")
                       .select("message_id", "parent_id"))
    leaves = messages.select("message_id").join(
        jump.select(F.col("parent_id").alias("message_id")), "message_id", "left_anti")
    count = messages.count()
    jumps = []  # the 1st, 2nd, 4th, ... message above each one
    while not jump.isEmpty() and 2 ** len(jumps) <= count:
        jumps.append(jump)
        above = jump.select(F.col("message_id").alias("parent_id"), F.col("parent_id").alias("next"))
        jump = cut_lineage(jump.join(above, "parent_id").select("message_id", F.col("next").alias("parent_id")))
    endless = jump.select("message_id")
    ways = leaves.join(endless, "message_id", "left_anti").select(
        F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("up"))
    for k in reversed(range(len(jumps))):
        further = ways.join(jumps[k], "message_id").select(
            "leaf", F.col("parent_id").alias("message_id"), (F.col("up") + 2**k).alias("up"))
        ways = cut_lineage(ways.union(further))
    return ways


def formatted(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One row per way from root to leaf: tree_id, rank, text and turns.

    ``messages`` has tree_id, message_id (unique), parent_id, role, text and
    score. A tree's ways are ranked by their mean score, longer ones first
    among equals; ``best`` keeps that many per tree, None all. ``turns`` gives
    for each turn its role, the range of its words in the text and whether it
    counts for the loss.
    """
    ways = branches(messages).join(
        messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).alias("score")), "message_id")
    scored = ways.groupBy("leaf", "tree_id").agg(F.avg("score").alias("mean"), F.count("*").alias("steps"))
    order = Window.partitionBy("tree_id").orderBy(F.desc("mean"), F.desc("steps"), "leaf")
    chosen = scored.withColumn("rank", F.row_number().over(order))
    if best is not None:
        chosen = chosen.where(F.col("rank") <= best)
    turns = (
        ways.select("leaf", "message_id", "up").join(chosen.select("leaf", "rank"), "leaf")
        .join(messages.select("tree_id", "message_id", "role", "text"), "message_id")
        .groupBy("tree_id", "rank", "leaf")
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "role", "text"))).alias("said")))
    schema = (f"tree_id {turns.schema['tree_id'].dataType.simpleString()}, rank int, text string, "
              "turns array<struct<role: string, start: long, end: long, loss: boolean>>")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, marks = zip(*map(_write, batch.column(2).to_pylist()), strict=True) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(marks, TURNS)],
                names=["tree_id", "rank", "text", "turns"])

    return turns.select("tree_id", "rank", "said").mapInArrow(write, schema)


TURNS = pa.list_(pa.struct([("role", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("loss", pa.bool_())]))


def _write(said: list[dict]) -> tuple[str, list[dict]]:
    parts, turns, at = [], [], 0
    for turn in said:
        role, words = turn["role"] or "", escape(turn["text"] or "")
        start = f"{TURN_START}{escape(role)}\n"
        turns.append({"role": role, "start": at + len(start), "end": at + len(start) + len(words),
                      "loss": role == "assistant"})
        parts += [start, words, TURN_END, "\n"]
        at += len(start) + len(words) + len(TURN_END) + 1
    return "".join(parts), turns


def digests(conversations: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their text: conv_id,
    n_turns, a digest of all turns (role and text, a line break after each),
    length and digest of the text under the loss mask, and formatted length."""
    schema = (f"conv_id {conversations.schema['tree_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
              "loss_chars long, loss_sha256 string, formatted_chars long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, turns in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                said = [(t["role"], unescape(text[t["start"]:t["end"]]), t["loss"]) for t in turns]
                loss = "".join(words for _, words, counts in said if counts)
                rows.append((len(said), _sha256("".join(f"{role}\n{words}\n" for role, words, _ in said)),
                             len(loss), _sha256(loss), len(text)))
            types = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]],
                names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return conversations.select("tree_id", "text", "turns").mapInArrow(read, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
