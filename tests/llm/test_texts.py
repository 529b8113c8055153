"""Quality rules, licenses, scores, mixing, personal data, chats and secrets
on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickenrich.llm import chat, licenses, lm_scoring, mixing, personal_data, quality, secret_scan
from clickenrich.llm.text import drawn

TEXTS = "doc_id long, text string, lang string, source string"


def test_binomial_bound_is_exact():
    for n, k, p in ((10, 3, 0.2), (200, 0, 0.01), (500, 12, 0.02), (40, 39, 0.9)):
        exact = sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1))
        assert abs(quality.binomial_cdf(k, n, p) - exact) < 1e-9


def test_quality_rules_reject_bad_texts_only(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice("abcdefghij") * rng.randrange(1, 9) for _ in range(60))
    rows = [(i, good() if i % 4 else good().replace(" ", "### "), "xx", "s") for i in range(4000)]
    rows += [(9000, None, None, None), (9001, "", "xx", "s"), (9002, "same words here " * 30, None, "s")]
    docs = spark.createDataFrame(rows, TEXTS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(4000)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(docs, labels).collect()}
    assert all(kept[i] == (i % 4 > 0) for i in range(4000)) and not any(kept[i] for i in (9000, 9001, 9002))
    assert quality.judge(docs.limit(0), labels).count() == 0


def test_few_labels_are_enough_for_quality_rules(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    strata = [("aa", 321), ("bb", 505), ("cc", 507), (None, 900), ("dd", 30)]  # good documents of each
    rows = [(lang, i < n, " ".join(word() + "##" * (i >= n) for _ in range(60))) for lang, n in strata for i in range(n + 40)]
    docs = spark.createDataFrame([(i, t, lang, "s") for i, (lang, _, t) in enumerate(rows)], TEXTS)
    labels = spark.createDataFrame([(i, int(good)) for i, (_, good, _) in enumerate(rows)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge(docs, labels).collect()}
    # Thirty good documents cannot prove any rule safe.
    assert all(kept[i] == (good or lang == "dd") for i, (lang, good, _) in enumerate(rows))


def test_license_places(spark):
    notice = licenses.NOTICES[1][1].replace("free of charge, ", "")
    texts = ["The MIT MIT License, apache-license", notice, None, "", "license mit", "x General PUBLIC license"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan(docs, licenses.templates(spark)).collect()}
    assert [(found[i].n_base, found[i].first_word, found[i].last_word, found[i].labels) for i in range(6)] == [
        (2, 2, 4, "apache,mit"), (0, None, None, "mit"), (0, None, None, ""), (0, None, None, ""),
        (0, None, None, ""), (1, 1, 1, "gpl")]


def test_license_spans_are_verified(spark):
    notice = licenses.NOTICES[0][1]
    texts = ["cc by " * 6, "Licensed under CC BY 4.0.", notice, notice, None]
    docs = spark.createDataFrame([(min(i, 2), t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = licenses.scan(docs, licenses.templates(spark)).collect()
    assert sorted((r.doc_id, r.labels) for r in found) == [(0, ""), (1, "cc-by"), (2, ""), (2, "mit"), (2, "mit")]
    assert licenses.scan(docs.limit(0), licenses.templates(spark)).count() == 0


def test_license_phrases_of_all_places(spark):
    rng = random.Random(12)
    words = ["mit", "apache", "License", "GENERAL", "public", "licenseé", "a"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "-", "\n", ". "]) for _ in range(60)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in licenses.scan(docs, licenses.templates(spark)).collect():
        split = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].lower())
        places = [(i, label) for label, phrase in licenses.PHRASES.items() for i in range(len(split))
                  if split[i:i + len(phrase.split())] == phrase.split()]
        assert (r.n_words, r.n_base) == (60, len(places))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))


def test_scores(spark):
    texts = ["the cat sat", "the dog sat", "The  zzz\n", None, "the cat " * 50]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in lm_scoring.score(docs, F.col("doc_id") == 2).collect()}
    tokens = [[*(t or "").lower().split(), "end"] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i != 2 for w in t)
    total = sum(count.values())
    for i, words in enumerate(tokens):
        want = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
        assert abs(rows[i].base_score - want) < 1e-9 and rows[i].train_tokens == total
        assert (rows[i].n_tokens, rows[i].n_known) == (len(words), sum(count[w] > 0 for w in words))
        assert rows[i].score < 0


def partial_matching(texts: list[str], text: str, order: int) -> float:
    """log10 probability of a text, byte by byte and with plain dictionaries."""
    seen: dict[bytes, Counter] = {}
    pad = b"\xff" * order
    for t in texts:
        raw = pad + t.encode() + b"\xff"
        for i in range(order, len(raw)):
            for n in range(order + 1):
                seen.setdefault(raw[i - n:i], Counter())[raw[i]] += 1
    raw, result = pad + text.encode() + b"\xff", 0.0
    for i in range(order, len(raw)):
        out: set[int] = set()
        for n in range(order, -1, -1):
            left = {s: k for s, k in seen.get(raw[i - n:i], {}).items() if s not in out}
            whole = sum(left.values()) + len(left)
            if raw[i] in left:
                result += math.log10(left[raw[i]] / whole)
                break
            result += math.log10(len(left) / whole) if left else 0
            out |= set(left)
        else:
            result -= math.log10(256 - len(out))
    return result


def test_scores_follow_contexts_across_words(spark):
    rng = random.Random(3)
    prose = "the old man went down to the sea and the young dog ran after him over the warm sand"
    words = prose.split()
    rng.shuffle(words)
    texts = [prose, prose + "\nthe end", "a man and a dog", "", prose, " ".join(words), "żółw  %", "the sea"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for order in (1, 4, 6):
        found = {r.doc_id: r.score for r in lm_scoring.score(docs, F.col("doc_id") >= 4, order).collect()}
        assert all(abs(found[i] - partial_matching(texts[:4], t, order)) < 1e-6 for i, t in enumerate(texts))
        # The same words, shuffled; a single byte of context ends at the space between them.
        assert order == 1 or found[4] > found[5] + 3
    untrained = lm_scoring.score(docs.where("doc_id = 7"), F.lit(True)).first()
    assert abs(untrained.score + 8 * math.log10(256)) < 1e-9


def test_scores_do_not_depend_on_slices(spark, monkeypatch):
    rng = random.Random(13)
    texts = ["".join(rng.choice("ab é\n") for _ in range(rng.randrange(90))) for _ in range(40)] + ["", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    whole = {r.doc_id: r.score for r in lm_scoring.score(docs, F.col("doc_id") % 5 == 0).collect()}
    monkeypatch.setattr(lm_scoring, "SLICE_BYTES", 37)
    sliced = {r.doc_id: r.score for r in lm_scoring.score(docs, F.col("doc_id") % 5 == 0).collect()}
    assert all(abs(whole[i] - sliced[i]) < 1e-9 for i in range(42)) and len(whole) == 42
    assert lm_scoring.score(docs.limit(0), F.lit(False)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.randrange(40)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 1.0), ("b", 5.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights, plan=mixing.MixPlan(docs_per_range=100))
    taken = mixed.join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.sum(F.col("epochs") * F.col("size")).alias("taken"), F.first("target").alias("target"),
        F.max("epochs").alias("most")).collect()
    assert len(taken) == 3 and all(abs(r.taken - r.target) <= 40 and r.most <= 2 for r in taken)
    assert abs(sum(r.target for r in taken) - 1.5 * sum(n for _, _, n in rows)) < 1e-6
    assert mixing.mix(docs.limit(0), weights).count() == 0


@pytest.mark.parametrize("rate", [50.0, 1.0, 0.2, 0.003])
def test_keys_of_any_rate_spread_over_the_ranges(spark, rate):
    keys = spark.range(100_000).select((-F.log((F.col("id") + 0.5) / 100_000) / rate).alias("key"))
    places = keys.select("key", F.floor(mixing.even_place(F.col("key")) * 1000).alias("range"))
    ranges = places.groupBy("range").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")) \
        .orderBy("range").collect()
    assert max(r.n for r in ranges) <= 32 * 100
    assert all(a.high < b.low for a, b in zip(ranges, ranges[1:]))


def test_drawn_rows_are_those_of_the_lowest_hashes(spark):
    rows = spark.range(20_000).select("id", F.lit(None).cast("string").alias("text"))
    for most in (0, 7, 400, 30_000):
        want = rows.orderBy(F.xxhash64("id"), "id").limit(most).collect()
        assert sorted(drawn(rows, most, ("id",)).collect()) == sorted(want)
    assert drawn(rows.limit(0), 5, ("id",)).count() == 0


def test_mix_takes_rows_with_equal_or_no_ids(spark):
    rows = [(None, "a b"), (None, "c d e"), (1, "f g"), (1, "f g"), (1, "f g"), (2, "h"), (3, "i j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    epochs = [(None, 2), (None, 2), (1, 2), (1, 2), (1, 1), (2, 0), (3, 1)]
    taken = Counter(map(tuple, mixing.take(docs, spark.createDataFrame(epochs, "doc_id long, epochs long")).collect()))
    assert taken == {(None, "a b"): 2, (None, "c d e"): 2, (1, "f g"): 5, (3, "i j"): 1}


def test_corpus_keeps_one_row_of_each_document(spark, scratch_dir):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "other words")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, scratch_dir).collect()) == [1, 2]


def test_personal_data_beyond_the_patterns(spark):
    rng = random.Random(4)
    digits = lambda n: "".join(str(rng.randrange(10)) for _ in range(n))
    # Numbers made up for the test.
    texts = [f"please call +1 (555) {digits(3)}-{digits(4)} for the {digits(2)} rooms\nplain words" for _ in range(300)]
    texts += ["please call (555) 123-4567 for the rooms", None, "", "a@b.example 1.2.3.4 1.2.3.999"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    model = personal_data.train(personal_data.example_lines(docs))
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs, model).collect()}
    assert [s.kind for s in found[300].spans] == ["phone"] and not found[300].strict
    assert [(s.kind, s.start, s.end) for s in found[303].strict] == [("email", 0, 11), ("ip", 12, 19)]
    assert not found[301].spans and not found[302].spans


def test_patterns_find_what_plain_ones_do():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    rng = random.Random(14)
    for _ in range(3000):
        text = "".join(rng.choice("a1.@-_ 2") for _ in range(rng.randrange(40)))
        want = [(k, *m.span()) for k, kind in enumerate(personal_data.KINDS) if kind in plain
                for m in re.finditer(plain[kind], text) if personal_data._valid(kind, m[0])]
        assert [s for s in personal_data.strict_spans(text) if personal_data.KINDS[s.kind] in plain] == want


def test_long_runs_take_no_longer():
    began = time.monotonic()
    for run in ("7" * 1_000_000, "a" * 1_000_000 + " @", "a@" + "b" * 1_000_000, "+1" + " " * 1_000_000):
        assert not personal_data.strict_spans(run)
    assert time.monotonic() - began < 5


def test_control_strings_are_broken_up():
    rng = random.Random(15)
    for _ in range(5000):
        text = "".join(rng.choice(["<", "|", ">", "/", "s", "[", "]", "\\", "\n", "INST", "im_end"]) for _ in range(12))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not re.search(r"<\||</?s>|\[/?INST|<<", escaped)


def test_conversations_are_read_back(spark):
    # Made-up turns, with repeated rows, nulls and control strings.
    rows = [(1, 0, "user", "<|a\\b|>"), (1, 1, "assistant", "<|</s>|>\\"), (1, 1, "assistant", "<|</s>|>\\"), (2, 0, None, None)]
    talks = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.digests(chat.formatted(chat.chains(talks))).collect()}
    for conv_id in (1, 2):
        said = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        loss = "".join(text for role, text in said if role == "assistant")
        assert found[conv_id].turns_sha256 == chat._sha256("".join(f"{role}\n{text}\n" for role, text in said))
        assert (found[conv_id].n_turns, found[conv_id].loss_chars) == (len(said), len(loss))
        assert found[conv_id].loss_sha256 == chat._sha256(loss)
    assert chat.formatted(chat.chains(talks.limit(0))).count() == 0


def test_branches_of_a_tree(spark):
    # Invented chat turns, with a ring and control strings.
    rows = [("a", None, "user", "</s>hi", 1.0), ("b", "a", "assistant", "yo", 0.1), ("c", "a", "assistant", "\\ok", 0.9),
            ("d", "c", "user", None, 1.0), ("x", "y", "user", "r", 1.0), ("y", "x", "user", "r", 1.0)]
    messages = spark.createDataFrame([("t", *r) for r in rows],
                                     "tree_id string, message_id string, parent_id string, role string, text string, score double")
    ways = chat.formatted(messages).orderBy("rank").collect()
    said = [[chat.unescape(w.text[t.start:t.end]) for t in w.turns] for w in ways]
    assert said == [["</s>hi", "\\ok", ""], ["</s>hi", "yo"]] and "</s>" not in ways[0].text
    assert chat.formatted(messages, best=1).count() == 1


def test_secrets(spark):
    rng = random.Random(6)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    # Credentials made up for the test.
    texts = [f'words before token = "{key()}" words after extraordinarilylongword' for _ in range(200)]
    texts += [None, "", "internationalization of everything", f"plain {key()} here"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = Counter(r.doc_id for r in secret_scan.scan(docs).collect())
    assert all(found[i] == 1 for i in range(200)) and not found[202]


def test_all_secrets_of_a_word(spark):
    rng = random.Random(7)
    key = lambda: "".join(rng.choice("0123456789abcdefghijkLMNOPQRSTUV") for _ in range(40))
    # Credentials made up for the test.
    a, b, c, d = key(), key(), key(), key()
    texts = [f'words before token = "{key()}" words after extraordinarilylongword' for _ in range(200)]
    texts += [f'export AWS_SECRET_ACCESS_KEY="{a}"', f"see https://files.example.org/some/path?token={b}",
              f'{{"description":"internationalization","token":"{c}","n":1,"password":"{d}"}}']
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = [(r.doc_id, r.candidate) for r in secret_scan.scan(docs).collect()]
    assert {(200, a), (201, f"token={b}"), (202, c), (202, d)} <= set(found)
    leads = {r.candidate: r.lead for r in secret_scan.candidates(docs.where("doc_id >= 200")).collect()}
    assert leads[a] == 'AWS_SECRET_ACCESS_KEY="' and leads[d] == f'{c}","n":1,"password":"'
