"""Groups of near-duplicate documents by fast similarity sketching.

A document is its set of word shingles. Its sketch has one value per bin: in
each round every shingle is thrown into a hashed bin, and a bin keeps the
smallest value of the first round that reached it. After as many rounds as
there are bins, each bin still empty gets a round of its own that all shingles
enter, so every bin fills, and the share of equal bins estimates the Jaccard
similarity with tight bounds at any set size.

Bands of bins name the candidates, and full sets confirm every link. Documents
with equal sets are one node. Of a bucket, each member is first compared with
one leader; only members that stay outside of their bucket's largest component
are then compared with the rest of the bucket, so a large group of copies costs
a few comparisons per member, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickenrich.llm.text import LOWER_TABLE, map_texts
from clickenrich.operators.components import connected_components
from clickenrich.session import written

EMPTY = np.uint64(2**64 - 1)
#: Documents of one family that a task compares with as many others.
BLOCK = 1500


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate. With these bands, a pair right at the
    similarity limit fails to meet in any bucket once in 300,000 times."""

    words: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    #: Pairs whose sketches agree less than this are not compared in full: five
    #: standard deviations below the limit.
    agreement: float = 0.67


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a text of fewer words
    is one shingle, a text without words has none."""
    parts = text.encode().translate(LOWER_TABLE).split()
    if not parts:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    width = min(words, len(h))
    key = np.full(len(h) - width + 1, width, np.uint64)
    for i in range(width):
        key = mix(key ^ h[i:len(h) - width + 1 + i])
    return np.unique(key)


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """One value per bin for a set that is not empty. A value holds the round
    in its upper 24 bits."""
    seeds = mix(np.arange(1, 2 * bins + 1, dtype=np.uint64))
    low, out, done = np.uint64(2**40 - 1), np.full(bins, EMPTY), 0
    at_once = max(1, 2048 // len(items))
    while done < bins and (done == 0 or (out == EMPTY).any()):
        rounds = np.arange(done, min(done + at_once, bins))
        h = mix(items ^ seeds[rounds][:, None])
        where = ((h >> np.uint64(40)) * np.uint64(bins)) >> np.uint64(24)
        np.minimum.at(out, where.ravel().astype(np.int64),
                      ((rounds.astype(np.uint64) << np.uint64(40))[:, None] | (h & low)).ravel())
        done += at_once
    for k in np.flatnonzero(out == EMPTY):
        out[k] = (np.uint64(bins + k) << np.uint64(40)) | (mix(items ^ seeds[bins + k]) & low).min()
    return out


def sketches(docs: DataFrame, sim: Similarity) -> DataFrame:
    """doc_id, n_shingles, digest of the set, one byte per bin, band keys."""

    def columns(texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {"n_shingles": [], "digest": [], "sketch": [], "buckets": []}
        for text in texts:
            items = shingles(text, sim.words)
            out["n_shingles"].append(len(items))
            out["digest"].append(xxhash.xxh3_128_digest(items.tobytes()) if len(items) else None)
            if len(items):
                bins = mix(sketch(items, sim.bands * sim.rows))
                key = np.arange(sim.bands, dtype=np.uint64)
                for row in bins.reshape(sim.bands, sim.rows).T:
                    key = mix(key ^ row)
                out["sketch"].append(bins.astype(np.uint8).tobytes())
                out["buckets"].append(key.view(np.int64))
            else:
                out["sketch"].append(None)
                out["buckets"].append(None)
        return out

    return map_texts(docs, "n_shingles long, digest binary, sketch binary, buckets array<long>", columns)


def _alike(pairs: DataFrame, nodes: DataFrame, sim: Similarity) -> DataFrame:
    """Of distinct pairs (a, b), those whose set sizes and sketches allow the
    wanted similarity, with the sketches' ``agreement``."""
    side = {x: nodes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                            F.col("sketch").alias(f"sketch_{x}")) for x in "ab"}
    both = pairs.join(side["a"], "a").join(side["b"], "b").where(
        100 * F.least("n_a", "n_b") >= sim.percent * F.greatest("n_a", "n_b"))
    bins, least = sim.bands * sim.rows, sim.agreement

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, bins) for i in (2, 3))
            share = (a == b).mean(axis=1)
            found = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(share)],
                                               names=["a", "b", "agreement"])
            yield found.filter(pa.array(share >= least))

    return both.select("a", "b", "sketch_a", "sketch_b").mapInArrow(compare, "a long, b long, agreement double")


def _linked(pairs: DataFrame, sets: DataFrame, sim: Similarity) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("items").alias(f"items_{x}")) for x in "ab")
    shared = F.size(F.array_intersect("items_a", "items_b"))
    union = F.size("items_a") + F.size("items_b") - shared
    return pairs.join(a, "a").join(b, "b").where(100 * shared >= sim.percent * union).select("a", "b")


def near_duplicates(docs: DataFrame, sim: Similarity = Similarity()) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest doc_id reachable over links)
    and kept (doc_id = component_id) for every document.

    Two documents are linked when their sets share at least ``percent`` of
    their union. Texts without words, and null texts, are linked with nothing.
    doc_id must be unique and not null.
    """
    all_docs = _stored(sketches(docs, sim))
    same = all_docs.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node"))
    same = _stored(same)
    nodes = all_docs.join(same.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")

    members = nodes.select(F.explode("buckets").alias("bucket"), F.col("doc_id").alias("b"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = _stored(members.join(shared, "bucket"))
    # What others were copied from meets most of them, and leads its buckets.
    company = _stored(members.groupBy("b").agg(F.sum("n").alias("met")))
    members = _stored(members.drop("n").join(company, "b"))
    sets = _stored(map_texts(
        docs.select("doc_id", "text").join(company.select(F.col("b").alias("doc_id")), "doc_id", "left_semi"),
        "items array<long>", lambda texts: {"items": [shingles(t, sim.words).view(np.int64) for t in texts]}))

    leaders = members.groupBy("bucket").agg(F.max_by("b", F.struct("met", -F.col("b"))).alias("a"))
    to_leader = _alike(_pairs(members.join(leaders, "bucket")), nodes, sim)
    other = F.explode(F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("to")),
                              F.struct(F.col("b").alias("of"), F.col("a").alias("to"))))
    nearest = _pairs(
        to_leader.select("agreement", other.alias("x")).groupBy("x.of")
        .agg(F.max_by("x.to", F.struct("agreement", -F.col("x.to"))).alias("a")).select("a", F.col("of").alias("b")))
    groups = connected_components(_linked(nearest, sets, sim))
    for _ in range(2):
        apart = _placed(members, groups).where("of != main.of")
        with_leader = _pairs(apart.select("b", F.col("main.leader").alias("a")))
        groups = _merged(groups, _linked(_alike(with_leader, nodes, sim), sets, sim))
    groups = _merged(groups, _rest(_placed(members, groups), nodes, sets, sim))

    names = groups.select("id", F.col("component").alias("name"))
    return (
        all_docs.select("doc_id", "n_shingles", "digest").join(same, "digest", "left")
        .join(names.withColumnRenamed("id", "node"), "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("name", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def _stored(df: DataFrame) -> DataFrame:
    return written(df, "near-duplicates")


def _pairs(rows: DataFrame) -> DataFrame:
    """Distinct pairs of different documents, the smaller id first."""
    return rows.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _placed(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets with their component (``of``), and their bucket's
    largest component and its leader (``main``)."""
    of = groups.select(F.col("id").alias("b"), F.col("component").alias("of"))
    placed = _stored(members.join(of, "b", "left").withColumn("of", F.coalesce("of", "b")))
    lead = F.max_by("b", F.struct("met", -F.col("b"))).alias("leader")
    largest = placed.groupBy("bucket", "of").agg(F.count("*").alias("n"), lead).groupBy("bucket").agg(
        F.max_by(F.struct("of", "leader"), F.struct("n", "of")).alias("main"), F.count("*").alias("components"))
    return placed.join(largest.where("components > 1"), "bucket")


def related(family: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``family`` (leader, doc_id, of, apart) cut into families that can hold links.

    Pages made from one template meet in the same buckets without being near
    copies. Put each set in one order, with what the family's leader lacks
    first. Two sets that are similar enough then share a shingle among the first
    of the larger one and the very first of the smaller one. Pages that share
    only their template don't, and drop out; no link is lost.
    """
    leaders = family.where("apart").select("leader").distinct().join(
        sets.select(F.col("doc_id").alias("leader"), F.col("items").alias("common")), "leader")
    n = F.size("items")
    ordered = F.concat(F.array_except("items", "common"), F.array_intersect("items", "common"))
    first = family.where("doc_id != leader").join(sets, "doc_id").join(leaders, "leader").select(
        "leader", "doc_id", "of", F.floor(n * (100 - percent) / (100 + percent)).alias("few"),
        F.posexplode(F.slice(ordered, F.lit(1), (F.floor(n * (100 - percent) / 100) + 1).cast("int"))).alias("at", "item"))
    meetings = first.groupBy("leader", "item").agg(
        F.min("doc_id").alias("with"), F.min("of").alias("low"), F.max("of").alias("high"),
        F.max(F.col("at") <= F.col("few")).alias("early")).where("early and low != high")
    ties = first.join(meetings, ["leader", "item"]).select("doc_id", "with")
    names = connected_components(ties).withColumnRenamed("id", "doc_id")
    return family.join(names, "doc_id").groupBy(F.col("component").alias("leader"), "doc_id").agg(
        F.max("apart").alias("apart"), F.first("of").alias("of"))


def _rest(placed: DataFrame, nodes: DataFrame, sets: DataFrame, sim: Similarity) -> DataFrame:
    """Links of the members still outside of their bucket's largest component
    with anything else in the bucket.

    Buckets with one leader hold much the same documents, so they are searched
    as one family: the leader first, then all that can have links there. Its members outside, and
    all its members, are each cut into blocks of about ``BLOCK`` documents. Every
    pair of an outside block and a block of all is a task's group; only links
    leave it.
    """
    family = _stored(placed.groupBy(F.col("main.leader").alias("leader"), F.col("b").alias("doc_id")).agg(
        F.max(F.col("of") != F.col("main.of")).alias("apart"), F.first("of").alias("of")))
    to_leader = _pairs(family.where("apart").select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
    family = _stored(related(family, sets, sim.percent))
    blocks = family.groupBy("leader").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("ys"),
        F.ceil(F.count_if("apart") / BLOCK).cast("int").alias("xs")).where("xs > 0")
    full = family.join(blocks, "leader").join(nodes.select("doc_id", "n_shingles", "sketch"), "doc_id").join(
        sets, "doc_id")
    columns = ["doc_id", "of", "n_shingles", "sketch", "items"]
    block = {x: F.pmod(F.hash("doc_id"), f"{x}s").alias(x) for x in "xy"}
    each = {x: F.explode(F.sequence(F.lit(0), F.col(f"{x}s") - 1)).alias(x) for x in "xy"}
    asking = full.where("apart").select("leader", block["x"], each["y"], *columns)
    all_of = full.select("leader", each["x"], block["y"], *columns)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        links = []
        if left.num_rows and right.num_rows:
            (ids, of, size, marks, items), (ids_b, of_b, size_b, marks_b, items_b) = (
                (*(t[c].to_numpy() for c in columns[:3]),
                 np.frombuffer(b"".join(t["sketch"].to_pylist()), np.uint8).reshape(t.num_rows, -1),
                 t["items"].to_numpy(zero_copy_only=False)) for t in (left, right))
            of, of_b = of.copy(), of_b.copy()
            for i in range(len(ids)):
                near = np.flatnonzero((of_b != of[i]) & (100 * np.minimum(size[i], size_b)
                                                         >= sim.percent * np.maximum(size[i], size_b)))
                near = near[(marks_b[near] == marks[i]).mean(axis=1) >= sim.agreement]
                for j in near:
                    union = len(np.unique(np.concatenate([items[i], items_b[j]])))
                    if of_b[j] != of[i] and 100 * (size[i] + size_b[j] - union) >= sim.percent * union:
                        links.append((ids[i], ids_b[j]))
                        of[of == of_b[j]] = of[i]  # one link joins the two components
                        of_b[of_b == of_b[j]] = of[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    key = ["leader", "x", "y"]
    all_of = all_of.toDF(*all_of.columns)  # columns of its own, beside those of the same table
    found = asking.groupBy(*key).cogroup(all_of.groupBy(*key)).applyInArrow(search, "a long, b long")
    return found.union(_linked(_alike(to_leader, nodes, sim), sets, sim))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components with further links between documents."""
    of = {x: groups.select(F.col("id").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab"}
    between = links.join(of["a"], "a", "left").join(of["b"], "b", "left").select(
        F.coalesce("of_a", "a").alias("a"), F.coalesce("of_b", "b").alias("b"))
    joined = connected_components(between).select(F.col("id").alias("was"), F.col("component").alias("now"))
    return _stored(
        groups.join(joined, F.col("component") == F.col("was"), "left")
        .select("id", F.coalesce("now", "component").alias("component"))
        .union(joined.join(groups.select(F.col("id").alias("was")), "was", "left_anti").select("was", "now")))
