"""Documents scored by prediction by partial matching.

The model is a trie of byte contexts. Each byte of a text, and its end, is
predicted from the ``order`` bytes before it, across words and lines. Where a
context has never seen the byte, the model escapes to the next shorter one, and
symbols that the longer context has ruled out are left out of the shorter one's
counts.

The chance of a byte depends only on itself and its context: a run of
``order`` + 1 bytes. Documents are dealt into blocks, and a block asks once for
each of its distinct runs. Spark adds up the runs' counts. Runs whose contexts
end alike meet in one group, which holds all longer contexts that their chances
need; contexts of up to two bytes are sent to every task. Counts of words, for
the plain score beside it, travel the same way.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickenrich.llm.text import LOWER_TABLE, shared
from clickenrich.session import written

BLOCK_BYTES = 32_000_000
#: Bytes of a block whose runs are told apart at once.
SLICE_BYTES = 1_000_000
#: Distinct runs whose chances are worked out together.
RUNS_AT_ONCE = 5_000
#: Longest context that is sent to every task.
SENT_ORDER = 2
#: Ends a text and fills the context of its first bytes; UTF-8 never has it.
END_BYTE = 255
END = ""  # of a text, among its words
#: Largest table by which numbers are dealt to runs without sorting them.
TABLE_SIZE = 1 << 25


class Contexts:
    """Counts of the symbols after all contexts of one length. A key holds the
    context's bytes and the symbol; ``shorter`` are the contexts a byte less."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int, shorter: Contexts | None):
        self.mask = (1 << 8 * (order + 1)) - 1
        self.keys, place = np.unique(keys & self.mask, return_inverse=True)
        self.counts = np.bincount(place, counts, len(self.keys))
        self.contexts, place = np.unique(self.keys >> 8, return_inverse=True)
        self.total = np.bincount(place, self.counts, len(self.contexts))
        self.kinds = np.bincount(place, minlength=len(self.contexts))
        # What the shorter context counts for the same symbols.
        self.ruled_out = np.bincount(place, shorter.count(self.keys), len(self.contexts)) if shorter else self.total * 0

    def count(self, runs: np.ndarray) -> np.ndarray:
        return _looked_up(self.keys, runs & self.mask, self.counts)[0]

    def after(self, runs: np.ndarray) -> list[np.ndarray]:
        """Total, kinds and ruled_out of each run's context, 0 if it is new."""
        return _looked_up(self.contexts, (runs & self.mask) >> 8, self.total, self.kinds, self.ruled_out)


def _looked_up(keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    if not len(keys):
        return [np.zeros(len(wanted)) for _ in values]
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return [np.where(keys[at] == wanted, v[at], 0) for v in values]


def trie(keys: np.ndarray, counts: np.ndarray, order: int, levels: tuple[Contexts, ...] = ()) -> tuple[Contexts, ...]:
    """Contexts of 0 to ``order`` bytes; ``levels`` are those already known."""
    for n in range(len(levels), order + 1):
        levels += (Contexts(keys, counts, n, levels[-1] if levels else None),)
    return levels


def log_chances(levels: tuple[Contexts, ...], runs: np.ndarray) -> np.ndarray:
    """log10 probability of each run's last byte after the others."""
    chance, escape = np.zeros(len(runs)), np.ones(len(runs))
    new = np.ones(len(runs), bool)
    seen_total = seen_kinds = np.zeros(len(runs))
    for level in reversed(levels):
        total, kinds, ruled_out = level.after(runs)
        count = level.count(runs)
        left = kinds - seen_kinds
        share = escape / np.maximum(total - seen_total + left, 1)
        chance = np.where(new & (count > 0), count * share, chance)
        new &= count == 0
        escape = np.where(left > 0, left * share, escape)
        seen_total, seen_kinds = ruled_out, kinds
    return np.log10(np.where(new, escape / (256 - seen_kinds), chance))


def _numbered(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and each key's place among them. Keys are
    below ``size``."""
    if size > TABLE_SIZE:
        return np.unique(keys, return_inverse=True)
    seen = np.zeros(size, bool)
    seen[keys] = True
    distinct = np.flatnonzero(seen)
    place = np.zeros(size, np.int32)
    place[distinct] = np.arange(len(distinct))
    return distinct, place[keys]


def byte_runs(texts: list[bytes], order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Slice by slice of the joined texts, the distinct runs of ``order`` + 1
    bytes in order, and the place among them of the run up to each byte and the
    end of every text."""
    gap = bytes([END_BYTE]) * order
    raw = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    predicted = np.ones(len(raw), bool)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + order)
    for n in range(1, order):  # only the first byte of a gap is an end
        predicted[ends + n] = False
    for start in range(order, len(raw), SLICE_BYTES):
        names, codes = _numbered(raw[start - order:start + SLICE_BYTES], 256)
        symbols, at = names, codes
        for n in range(1, order + 1):
            keys = at[:-1].astype(np.int64) * len(symbols) + codes[n:]
            if n == order:
                keys = keys[predicted[start:start + SLICE_BYTES]]
            distinct, at = _numbered(keys, len(names) * len(symbols))
            names = names[distinct // len(symbols)] << 8 | symbols[distinct % len(symbols)]
        yield names, at


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs and their counts, added up over the parts."""
    runs, place = np.unique(np.concatenate([r for r, _ in parts]), return_inverse=True)
    return runs, np.bincount(place, np.concatenate([n for _, n in parts]), len(runs))


def _lowered(table: pa.Table) -> list[bytes]:
    return [t.encode().translate(LOWER_TABLE) for t in table["text"].to_pylist()]


ASKED = "block long, token string, run long, n long"


def _asked(table: pa.Table, order: int) -> pa.Table:
    """Distinct words and byte runs of a block with their count in its training
    texts; a row has either."""
    texts, held_out = _lowered(table), table["held_out"].to_numpy()
    known: Counter = Counter()
    new: set[bytes] = set()
    for text, out in zip(texts, held_out, strict=True):
        (new if out else known).update(text.split())
    new.difference_update(known)
    tokens = [END, *(w.decode() for w in known), *(w.decode() for w in new)]
    trains = np.repeat(~held_out, np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    parts, done = [], 0
    for runs, at in byte_runs(texts, order):
        parts.append((runs, np.bincount(at[trains[done:done + len(at)]], minlength=len(runs))))
        done += len(at)
        if len(parts) == 8:
            parts = [_counted(parts)]
    runs, n = _counted(parts)
    counts = np.concatenate([[np.count_nonzero(~held_out)], np.fromiter(known.values(), np.int64, len(known)),
                             np.zeros(len(new), np.int64), n])
    return pa.table({
        "block": pa.array(np.full(len(counts), table["block"][0].as_py())),
        "token": pa.array(tokens + [None] * len(runs), pa.string()),
        "run": pa.concat_arrays([pa.nulls(len(tokens), pa.int64()), pa.array(runs, pa.int64())]),
        "n": pa.array(counts.astype(np.int64))})


def _run_chances(asked: DataFrame, order: int) -> DataFrame:
    """run and value, its last byte's log10 probability, for all distinct runs."""
    counts = written(asked.where("run is not null").groupBy("run").agg(F.sum("n").alias("n")), "byte-runs")
    short = counts.where("n > 0").groupBy(
        F.col("run").bitwiseAND((1 << 8 * (SENT_ORDER + 1)) - 1).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    levels = shared(asked.sparkSession, trie(
        short["key"].to_numpy(), short["n"].to_numpy(), min(order, SENT_ORDER)))

    def chances(table: pa.Table) -> pa.Table:
        runs, n = table["run"].to_numpy(), table["n"].to_numpy()
        values = log_chances(trie(runs[n > 0], n[n > 0], order, levels()), runs)
        return pa.table({"run": table["run"], "value": pa.array(values)})

    # All runs that share the shortest context not sent are in one group.
    context = F.shiftright("run", 8).bitwiseAND((1 << 8 * (SENT_ORDER + 1)) - 1)
    groups = counts.count() // RUNS_AT_ONCE + 1
    return counts.groupBy(F.pmod(F.xxhash64(context), F.lit(groups))).applyInArrow(chances, "run long, value double")


def score(docs: DataFrame, held_out: Column, order: int = 4) -> DataFrame:
    """doc_id, held_out, n_tokens (words and one end), n_known (of them, in
    training texts), train_tokens, base_score (add-0.1 unigram log10
    probability of the tokens) and score (log10 probability of the text's bytes
    and its end, each after up to ``order`` bytes, 1 to 6).

    Texts are lower-cased (A-Z). Those where ``held_out`` is not true train the
    model; all are scored. A null text is an empty one: just an end. With no
    training text at all, every byte is new.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    dealt = docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    asked = written(dealt.groupBy("block").applyInArrow(lambda table: _asked(table, order), ASKED), "asked")
    words = asked.where("token is not null")
    counts = words.groupBy("token").agg(F.sum("n").alias("value"))
    total = counts.where("value > 0").agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first().asDict()

    def score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
        words, runs = answers.filter(answers["token"].is_valid()), answers.filter(answers["run"].is_valid())
        known, chance = runs["run"].to_numpy(), runs["value"].to_numpy()
        order_of = known.argsort()
        known, chance = known[order_of], chance[order_of]
        place = {w.encode(): i for i, w in enumerate(words["token"].to_pylist())}
        count = words["value"].to_numpy()
        base = np.log10((count + 0.1) / (total["tokens"] + 0.1 * (total["kinds"] + 1)))
        end = place[END.encode()]
        lowered = _lowered(texts)
        n_tokens, n_known, base_score = [], [], []
        for text in lowered:
            found = text.split()
            at = np.fromiter(map(place.__getitem__, found), np.int64, len(found))
            n_tokens.append(len(found) + 1)
            n_known.append(int(np.count_nonzero(count[at]) + (count[end] > 0)))
            base_score.append(base[at].sum() + base[end])
        size = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
        start, text_score, done = np.cumsum(size) - size, np.zeros(len(lowered)), 0
        for found, at in byte_runs(lowered, order):
            if len(at):  # a slice may begin and end within texts
                here = slice(np.searchsorted(start, done, "right") - 1, np.searchsorted(start, done + len(at)))
                text_score[here] += np.add.reduceat(
                    chance[np.searchsorted(known, found)][at], np.maximum(start[here] - done, 0))
                done += len(at)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()),
            "n_known": pa.array(n_known, pa.int64()),
            "train_tokens": pa.array([total["tokens"]] * len(lowered), pa.int64()),
            "base_score": pa.array(base_score, pa.float64()), "score": pa.array(text_score, pa.float64())})

    nothing = F.lit(None)
    answers = words.select("block", "token").join(counts, "token").select(
        "block", "token", nothing.cast("long").alias("run"), F.col("value").cast("double").alias("value")).union(
        asked.where("run is not null").select("block", "run").join(_run_chances(asked, order), "run").select(
            "block", nothing.cast("string").alias("token"), "run", "value"))
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score_block, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                     "base_score double, score double")
