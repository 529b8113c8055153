"""Spelling variants, hard negatives and fingerprints against searches of all
pairs on small tables with odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickenrich.llm import fingerprints, hard_negatives, spelling


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_of_all_pairs(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abéÿ𝒳") for _ in range(rng.randrange(4, 8))) for _ in range(150)]
    counts = {w: int(3 ** rng.uniform(0, 6)) for w in words}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)]
    found = {r.word: r for r in spelling.group_variants(spark.createDataFrame(rows, "word string"), 5, 3, 2).collect()}
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert set(found) == set(known)
    forms = {}
    for w, n in known.items():
        near = sorted((-known[v], v.encode(), v) for v in known if one_letter_apart(w, v))
        forms[w] = near[0][2] if near and -near[0][0] >= 2 * n else None
        assert (found[w].n, found[w].n_near, found[w].form) == (n, len(near), forms[w])
        assert found[w].form_n == known.get(forms[w])
    for w in known:
        root = w
        while forms[root]:
            root = forms[root]
        assert found[w].root == root


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Élan vital,x2y ÀB"), (2, None), (3, "")], "doc_id long, text string")
    assert Counter(r.word for r in spelling.letter_runs(docs).collect()) == Counter(["Élan", "vital", "x", "y", "Àb"])
    assert spelling.group_variants(spelling.letter_runs(docs.limit(0))).count() == 0


@pytest.mark.parametrize("spread", [0.0, 0.6])
def test_hard_negatives_of_all_pairs(spark, spread):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + 0.3 * rng.normal(size=8)) * (1 + spread * rng.random()) for i in range(700)]
    vectors[100:250] = [vectors[100]] * 150  # copies
    rows = [(i, v.tolist(), int(rng.integers(3)), "x") for i, v in enumerate(vectors)]
    rows += [(900, None, 1, "x"), (1000, [1.0] * 8, None, "x"), (1100, [1.0] * 7 + [None], 1, "x"),
             (1200, [float("nan")] * 8, 1, "x"), (1300, [float("inf")] * 8, 1, "x"), (1400, [1.0], 1, "x"), (1500, [], 1, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string")
    plan = hard_negatives.TreePlan(sample=300, ways=4, leaf_rows=40, anchors=20)
    usable = hard_negatives.usable_vectors(table)
    found = hard_negatives.hard_negatives(usable, F.col("vec_id") % 20 == 0, plan=plan)
    got = {(r.anchor_id, r.positive_id, r.rank): (r.negative_id, r.positive_score, r.negative_score)
           for r in found.collect()}
    whole = np.floor(256 * np.array(vectors)).astype(int)
    scores, want = whole @ whole.T, {}
    for a in range(0, 700, 20):
        order = sorted((b for b in range(700) if b != a), key=lambda b: (-scores[a, b], b))
        for p in [b for b in order if rows[b][2] == rows[a][2]][:5]:
            top = scores[a, p]
            fit = [b for b in order if rows[b][2] != rows[a][2] and 80 * top <= 100 * scores[a, b] <= 100 * top][:5]
            want |= {(a, p, i + 1): (b, top, scores[a, b]) for i, b in enumerate(fit)}
    assert got == want
    assert hard_negatives.hard_negatives(usable.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_a_window_skips_leaves():
    rng = np.random.default_rng(10)
    rows = np.concatenate([c + rng.normal(size=(200, 8)) for c in 300 * rng.normal(size=(9, 8))])
    tree, seen = hard_negatives.Tree(rows, (rows**2).sum(axis=1).max(), 100, 8), {}
    leaf = tree.put(rows, seen)
    for number, (near, far) in seen.items():
        tree.nodes[number].near, tree.nodes[number].far = near, far
    scores = rows[:50] @ rows.T
    low, high = np.quantile(scores, 0.99, axis=1), scores.max(axis=1)
    anchor, met = tree.meets(rows[:50], low, high)
    pairs = set(zip(anchor.tolist(), met.tolist(), strict=True))
    fits = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert {(int(a), int(leaf[r])) for a, r in zip(*fits, strict=True)} <= pairs
    assert len(pairs) < 50 * tree.leaves / 2


def test_probes_that_meet_many_leaves_come_in_small_batches():
    rows = np.random.default_rng(12).normal(size=(600, 4))
    tree, seen = hard_negatives.Tree(rows, (rows**2).sum(axis=1).max(), 8, 8), {}
    tree.put(rows, seen)
    for number, (near, far) in seen.items():
        tree.nodes[number].near, tree.nodes[number].far = near, far
    ids = pa.array(range(600))
    probes = pa.RecordBatch.from_arrays(
        [ids, ids, ids, pa.array(rows.tolist()), pa.array([-np.inf] * 600), pa.array([np.inf] * 600)],
        names=["anchor_id", "positive_id", "label", "vector", "low", "high"])
    batches = list(hard_negatives.with_leaves(tree, probes, 100))
    assert max(b.num_rows for b in batches) <= 100
    pairs = [p for b in batches for p in zip(b["anchor_id"].to_pylist(), b["leaf"].to_pylist(), strict=True)]
    assert len(pairs) == len(set(pairs)) == 600 * tree.leaves


def test_fingerprints_survive_small_edits(spark):
    rng = random.Random(11)
    text = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n))
    texts = [text(40 * (1 + i % 9)) for i in range(300)] + ["One, two!", "two ONE", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    known = fingerprints.lexicon(docs, fingerprints.Band(0.01, 0.2))
    count = Counter(w for t in texts for w in fingerprints.terms(t or ""))
    assert set(known) == {w for w, n in count.items() if 0.01 * 304 <= n <= 0.2 * 304}
    edited = docs.withColumn("text", F.regexp_replace("text", r"^(\S+ ){10}", ""))
    was, now = ({r.doc_id: r.fingerprint for r in fingerprints.fingerprints(d, known).collect()} for d in (docs, edited))
    assert was[300] == was[301] and was[302] == was[303] and len({was[i] for i in range(300)}) == 300
    near = [fingerprints.alike(was[i], now[i]) for i in range(300)]
    other = [fingerprints.alike(was[i], was[i + 9]) for i in range(290)]
    assert np.mean(near) > 0.6 and np.mean(other) < 0.1 and min(near) > 0.2
    assert fingerprints.alike(was[5], was[5]) == 1 and fingerprints.alike(None, was[5]) == 0
    assert not fingerprints.lexicon(docs.limit(0))
