"""Leaked passages against a search of every window."""

from __future__ import annotations

import random

import corpus_pipeline
from clickenrich.llm import decontaminate
from clickenrich.llm.decontaminate import ItemAutomaton, LeakLimits, find_leaks, remove_leaks


def _windows(words, n):
    return [words[i:i + n] for i in range(len(words) - n + 1)] if len(words) >= n else [words] if words else []


def test_automaton_equals_a_search_of_every_window():
    rng = random.Random(3)
    for _ in range(1500):
        kinds, n = rng.choice([2, 3, 5]), rng.choice([1, 2, 3, 4])
        items = [(str(i), [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(8))]) for i in range(4)]
        words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randrange(20))]
        hit, names = set(), set()
        for name, item in items:
            for w in _windows(item, n):
                for i in range(len(words) - len(w) + 1):
                    if words[i:i + len(w)] == w:
                        hit |= set(range(i, i + len(w)))
                        names.add(name)
        spans, found = ItemAutomaton(items, n).leaks(words)
        assert {i for a, b in spans for i in range(a, b)} == hit and found == names


def test_leaks_are_cut_or_dropped(spark):
    items = spark.createDataFrame([(1, "a b c d"), (2, None), (3, "é-f"), (1, "a b c d")], "item_id long, text string")
    texts = ["start A, b! c d. " + "end " * 40, "a b c d", None, "", "É f", "é F " + "x " * 20]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    leaks = {r.doc_id: r for r in find_leaks(docs, items, 3).collect()}
    assert [leaks[i]["items"] for i in range(6)] == [["1"], ["1"], [], [], [], ["3"]]
    left = {r.doc_id: r for r in remove_leaks(docs, items, LeakLimits(window=3, max_coverage=0.2)).collect()}
    assert sorted(left) == [0, 2, 3, 4, 5]
    assert left[0].text == "start . " + "end " * 40 and left[5].text == " " + "x " * 20 and left[0].spans == "kept"
    assert remove_leaks(docs, items.limit(0)).count() == 6


def test_rows_with_equal_or_no_ids_stay_apart(spark, monkeypatch):
    item = "one two three four five six seven eight nine ten"
    other = "red blue green pink grey black white brown gold teal"
    filler = " ".join(f"word{i}" for i in range(60))
    rows = [(None, f"{filler} {item}"), (None, "nothing here"), (7, f"{item} {filler} {other}"), (7, filler), (7, filler), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([("a", item), ("b", other)], "item_id string, text string")
    for at_once in (100_000, 10):  # one automaton, then two
        monkeypatch.setattr(decontaminate, "WORDS_AT_ONCE", at_once)
        found = [(r.doc_id, r.n_words, len(r.spans), r["items"]) for r in find_leaks(docs, items).collect()]
        assert sorted(found, key=str) == sorted([
            (None, 70, 1, ["a"]), (None, 2, 0, []), (7, 80, 2, ["a", "b"]), (7, 60, 0, []), (7, 60, 0, []), (8, 0, 0, [])], key=str)
        kept = remove_leaks(docs, items, LeakLimits(max_coverage=0.3)).collect()
        assert sorted(((r.doc_id, r.text and r.text.strip()) for r in kept), key=str) == sorted([
            (None, filler), (None, "nothing here"), (7, filler), (7, filler), (7, filler), (8, None)], key=str)


def test_corpus_keeps_the_rest_of_a_text_with_a_short_leak(spark, scratch_dir):
    item = "one two three four five six seven eight nine ten"
    filler = " ".join(f"word{i}" for i in range(60))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, f"{item} {filler}"), (2, f"{item} and more")], "doc_id long, text string")
    kept = corpus_pipeline.keep_clean(spark, docs, scratch_dir).collect()
    assert [(r.doc_id, r.text.strip()) for r in kept] == [(1, filler)]
