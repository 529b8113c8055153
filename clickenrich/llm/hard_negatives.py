"""Hard negatives: rows of another label that are nearly as close to an anchor
as its positives.

A tree of split points divides the vectors: each row goes to the nearest of a
node's points, and on from there to a leaf. Every point knows the range of its
distances to the rows below each of its siblings. A search for rows within a
window of distances then skips a sibling if its range and the window around the
anchor cannot meet. Leaves are searched row by row, so results are exact.

Closeness is the inner product of integer vectors. A further coordinate gives
all rows the same length, which turns windows of products into windows of
distances. The tree is grown on a bounded sample; all rows are put into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickenrich.llm.text import shared
from clickenrich.session import written

PROBES = "anchor_id long, positive_id long, label int, vector array<double>, low double, high double, leaf int"
FOUND = "anchor_id long, positive_id long, found_id long, score long"


@dataclass(frozen=True)
class TreePlan:
    """``sample``: rows (about) that the tree is grown on, in the driver.
    ``ways``: points of a node. ``leaf_rows``: rows that a leaf should have;
    one with more is searched in blocks of that size. ``anchors``: anchors
    (about) that meet a block in one task."""

    sample: int = 10_000
    ways: int = 8
    leaf_rows: int = 2_000
    anchors: int = 10_000


@dataclass
class Node:
    """Split points, what lies below each (a node's number, or ~leaf), and the
    least and greatest distance of each point to the rows below each."""

    points: np.ndarray
    below: list[int] = field(default_factory=list)
    near: np.ndarray | None = None
    far: np.ndarray | None = None


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


class Tree:
    """``longest``: square of the greatest length of a row's vector."""

    def __init__(self, sample: np.ndarray, longest: float, leaf_size: int, ways: int):
        self.longest, self.nodes, self.leaves = longest, [], 0
        self._grow(self.lifted(sample), max(leaf_size, ways), ways)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Rows with the coordinate that gives them all the same length."""
        return np.column_stack([rows, np.sqrt(np.maximum(self.longest - (rows**2).sum(axis=1), 0))])

    def _grow(self, rows: np.ndarray, leaf_size: int, ways: int) -> int:
        chosen, away = [0], None
        while len(rows) > leaf_size and len(chosen) < ways:  # the next point is the farthest from all others
            last = distances(rows, rows[chosen[-1:]])[:, 0]
            away = last if away is None else np.minimum(away, last)
            if away.max() <= 1e-3:
                break
            chosen.append(int(away.argmax()))
        if len(chosen) == 1:
            self.leaves += 1
            return ~(self.leaves - 1)
        node = Node(rows[chosen])
        self.nodes.append(node)
        number, nearest = len(self.nodes) - 1, distances(rows, node.points).argmin(axis=1)
        node.below = [self._grow(rows[nearest == i], leaf_size, ways) for i in range(len(chosen))]
        node.near, node.far = np.full((2, len(chosen), len(chosen)), [[[np.inf]], [[-np.inf]]])
        return number

    def put(self, rows: np.ndarray, seen: dict[int, tuple[np.ndarray, np.ndarray]] | None = None) -> np.ndarray:
        """The leaf of every row. ``seen`` collects the ranges of distances."""
        rows, leaf = self.lifted(rows), np.zeros(len(rows), np.int32)
        todo = [(0, np.arange(len(rows)))] if self.nodes else []
        while todo:
            number, here = todo.pop()
            node = self.nodes[number]
            away = distances(rows[here], node.points)
            nearest = away.argmin(axis=1)
            for i, below in enumerate(node.below):
                mine = nearest == i
                if not mine.any():
                    continue
                if seen is not None:
                    near, far = seen.setdefault(number, (node.near.copy(), node.far.copy()))
                    near[:, i] = np.minimum(near[:, i], away[mine].min(axis=0))
                    far[:, i] = np.maximum(far[:, i], away[mine].max(axis=0))
                if below < 0:
                    leaf[here[mine]] = ~below
                else:
                    todo.append((below, here[mine]))
        return leaf

    def meets(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of anchor and leaf such that the leaf may hold rows whose
        product with the anchor is from ``low`` to ``high``."""
        if not self.nodes:
            return np.arange(len(anchors)), np.zeros(len(anchors), np.int32)
        whole = (anchors**2).sum(axis=1) + self.longest
        slack = 1e-6 * np.sqrt(whole) + 1e-3  # of rounded distances
        inner, outer = (np.sqrt(np.maximum(whole - 2 * s, 0)) for s in (high, low))
        anchors = np.column_stack([anchors, np.zeros(len(anchors))])
        found, todo = [], [(0, np.arange(len(anchors)))]
        while todo:
            number, here = todo.pop()
            node = self.nodes[number]
            away = distances(anchors[here], node.points)[:, :, None]
            r, e = outer[here, None, None], slack[here, None, None]
            can = ((node.near <= away + r + e) & (node.far >= away - r - e)
                   & (node.far + away >= inner[here, None, None] - e)).all(axis=1)
            for i, below in enumerate(node.below):
                if below < 0:
                    found.append((here[can[:, i]], ~below))
                elif can[:, i].any():
                    todo.append((below, here[can[:, i]]))
        return (np.concatenate([a for a, _ in found]),
                np.concatenate([np.full(len(a), leaf, np.int32) for a, leaf in found]))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def with_leaves(tree: Tree, probes: pa.RecordBatch, together: int = 1000) -> Iterator[pa.RecordBatch]:
    """A row for each probe and leaf that it meets. A probe may meet most leaves
    of a large tree, so no batch has more than ``together`` of these rows."""
    for at in range(0, probes.num_rows, together):
        part = probes.slice(at, together)
        low, high = (part.column(i).to_numpy() for i in (4, 5))
        anchor, leaf = tree.meets(_matrix(part.column(3)), low, high)
        for first in range(0, len(anchor), together):
            some = slice(first, first + together)
            yield pa.RecordBatch.from_arrays([*part.take(pa.array(anchor[some])).columns, pa.array(leaf[some])],
                                             names=[*part.schema.names, "leaf"])


def usable_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id, label and vector, its components times ``scale`` rounded down,
    so that products are exact integers (below 2**53). Rows take no part whose
    id, label or vector is null, that have a null, infinite or NaN component,
    or whose length is not the most frequent one."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    length = good.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return good.where(F.size("embedding") == (length.length if length else 0)).select(
        "vec_id", F.col("label").cast("int").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))


class Index:
    """All rows by leaf and block, and the tree that leads there."""

    def __init__(self, rows: DataFrame, plan: TreePlan):
        spark, self.plan = rows.sparkSession, plan
        square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
        self.count, longest = rows.agg(F.count("*"), F.max(square)).first()
        part = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(self.count // plan.sample + 1)) == 0)
        sample = np.array([r.vector for r in part.select("vector").collect()] or [[0.0]])
        tree = Tree(sample, longest or 0.0, plan.leaf_rows * len(sample) // max(self.count, 1), plan.ways)
        grown = shared(spark, tree)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: dict[int, tuple[np.ndarray, np.ndarray]] = {}
            for batch in batches:
                grown().put(_matrix(batch.column(0)), seen)
            for number, (near, far) in seen.items():
                point, child = np.indices(near.shape).reshape(2, -1)
                yield pa.RecordBatch.from_pydict({
                    "node": np.full(near.size, number), "point": point, "child": child,
                    "near": near.ravel(), "far": far.ravel()})

        ranges = rows.select("vector").mapInArrow(measure, "node long, point long, child long, near double, far double")
        for r in ranges.groupBy("node", "point", "child").agg(F.min("near"), F.max("far")).collect():
            tree.nodes[r.node].near[r.point, r.child], tree.nodes[r.node].far[r.point, r.child] = r[3], r[4]
        self.tree = shared(spark, tree)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaves = grown().put(_matrix(batch.column(2))) if batch.num_rows else []
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())],
                                                 names=["vec_id", "label", "vector", "leaf"])

        placed = written(rows.select("vec_id", "label", "vector").mapInArrow(
            place, "vec_id long, label int, vector array<double>, leaf int"), "vectors")
        self.blocks = written(placed.groupBy("leaf").agg(
            F.ceil(F.count("*") / plan.leaf_rows).cast("int").alias("blocks")), "leaves")
        self.rows = placed.join(self.blocks, "leaf").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")).drop("blocks")

    def _best(self, probes: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The k best rows for each probe among those of the leaves it names."""
        shares = probes.select("anchor_id").distinct().count() // self.plan.anchors + 1
        asked = probes.join(self.blocks, "leaf").withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn(
            "share", F.pmod(F.xxhash64("anchor_id"), F.lit(shares)).cast("int"))
        held = self.rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

        def compare(asked: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            vectors = _matrix(rows["vector"]) if len(ids) else None
            out = []
            for at in range(0, asked.num_rows if len(ids) else 0, 1000):
                part = asked.slice(at, 1000)
                score = _matrix(part["vector"]) @ vectors.T
                low, high, anchor, label = (part[c].to_numpy()[:, None] for c in ("low", "high", "anchor_id", "label"))
                fits = ((labels == label) == same_label) & (ids != anchor) & (score >= low) & (score <= high)
                score[~fits] = -np.inf
                least = np.partition(score, -k, axis=1)[:, -k:-k + 1 or None] if len(ids) > k else -np.inf
                probe, row = np.nonzero(fits & (score >= least))
                order = np.lexsort((row, -score[probe, row], probe))
                probe, row = probe[order], row[order]
                first = np.arange(len(probe)) - np.searchsorted(probe, probe) < k
                probe, row = probe[first], row[first]
                out.append(pa.table({
                    "anchor_id": part["anchor_id"].take(probe), "positive_id": part["positive_id"].take(probe),
                    "found_id": ids[row], "score": score[probe, row].astype(np.int64)}))
            return pa.concat_tables(out) if out else pa.table(
                {c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "found_id", "score")})

        group = ("leaf", "block", "share")
        found = asked.groupBy(*group).cogroup(held.groupBy(*group)).applyInArrow(compare, FOUND)
        rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= k)

    def search(self, probes: DataFrame, k: int, same_label: bool) -> DataFrame:
        """anchor_id, positive_id, found_id, score and rank of the ``k`` rows
        with the highest products from ``low`` to ``high``, smaller ids first
        among equals, that have the anchor's label or (``same_label`` false)
        another one.

        ``probes`` has anchor_id, positive_id (which tells the probes of an
        anchor apart), label, vector, leaf, low and high. The anchor's own leaf
        comes first: k rows found there narrow the window for all others.
        """
        probes = written(probes, "probes")
        at_home = self._best(probes, k, same_label).groupBy("anchor_id", "positive_id").agg(
            F.count("*").alias("found"), F.min("score").alias("least")).where(F.col("found") == k)
        narrowed = probes.drop("leaf").join(at_home, ["anchor_id", "positive_id"], "left").withColumn(
            "low", F.greatest("low", F.col("least").cast("double"))).select(
            "anchor_id", "positive_id", "label", "vector", "low", "high")
        tree = self.tree

        def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from with_leaves(tree(), batch)

        return self._best(narrowed.mapInArrow(leaves, PROBES), k, same_label)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, plan: TreePlan = TreePlan()) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score.

    ``rows`` has vec_id, label and vector (see ``usable_vectors``). An anchor's
    positives are the closest other rows of its label. For each of them come
    the closest rows of other labels that are no closer than the positive and
    have at least ``least_percent`` of its score. Without such rows a positive
    has no result. Copies of a vector under other ids are rows like any other.
    """
    index = Index(written(rows, "vectors"), plan)
    anchors = index.rows.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector", "leaf")
    open_window = [F.lit(v).alias(n) for n, v in (("low", float("-inf")), ("high", float("inf")))]
    close = written(index.search(anchors.select("*", F.col("anchor_id").alias("positive_id"), *open_window),
                                 positives, same_label=True).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Below zero, no score is both up to the positive's and a smaller part of it.
    windows = close.where("positive_score >= 0").join(anchors, "anchor_id").withColumn(
        "low", F.expr(f"(positive_score * {least_percent} + 99) div 100").cast("double")).withColumn(
        "high", F.col("positive_score").cast("double"))
    found = index.search(windows.drop("positive_score"), negatives, same_label=False)
    return found.join(close, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
