"""Near-duplicate groups against a search of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from clickenrich.llm.near_duplicates import Similarity, near_duplicates, related

SCHEMA = "doc_id long, text string, doc string"


def _set(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def test_groups_equal_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "one two", "one two", "x" * 50_000, "long " * 20_000]
    for _ in range(12):
        words = [f"w{rng.randrange(300)}" for _ in range(80)]
        for _ in range(6):  # copies with up to six changed words, at both sides of the limit
            copy = list(words)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(80)] = "changed%d" % rng.randrange(99)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "an extra column") for i, t in enumerate(texts)], SCHEMA)
    sets = [_set(t, 5) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_duplicates(docs, Similarity(words=5)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def _related(spark, sets, percent=80):
    """Families of sets led by the first one, each a component of its own."""
    family = spark.createDataFrame([(0, i, i, i > 0) for i in range(len(sets))],
                                   "leader long, doc_id long, of long, apart boolean")
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets)], "doc_id long, items array<long>")
    return {r.doc_id: r.leader for r in related(family, rows, percent).collect()}


def test_pages_of_one_template_are_not_compared(spark):
    template = set(range(1000, 1180))  # 180 shingles, and 25 to 35 of their own: 72 to 78% alike
    pages = [template | {10_000 * (i + 1) + k for k in range(25 + i % 11)} for i in range(400)]
    assert _related(spark, pages) == {}
    copy = pages[7] - {1000} | {5}
    assert set(_related(spark, [*pages, copy])) == {7, 400}


def test_similar_sets_stay_in_one_family(spark):
    rng = random.Random(3)
    sets = []
    for _ in range(25):
        base = set(rng.sample(range(400), rng.choice([1, 2, 5, 9, 40, 150])))
        for _ in range(6):
            kept = {x for x in base if rng.random() > 0.1}
            sets.append((kept | set(rng.sample(range(400), len(base) // 12))) or base)
    found = _related(spark, sets)
    links = [(a, b) for a, b in combinations(range(1, len(sets)), 2)
             if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert len(links) > 50 and all(a in found and found[a] == found[b] for a, b in links)
