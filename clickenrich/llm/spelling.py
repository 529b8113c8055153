"""Spelling variants: rare words that are one letter away from a frequent one.

All letters are mapped to a few symbols. Two words that differ by one inserted,
deleted or replaced letter then have reduced words that differ by one symbol at
most, so each word looks up the one-edit neighbourhood of its reduced word
among all reduced words. What it finds there is compared letter by letter. With
few symbols, neighbourhoods are small and the table of reduced words is short;
with more, fewer strangers share a reduced word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickenrich.session import written

SYMBOLS = "0123456789"
#: Letters with a symbol of their own choice: a-z and the accented Latin letters.
LETTERS = "".join(map(chr, [*range(0x61, 0x7B), *range(0xC0, 0x100)]))


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every maximal run of Latin letters (A-Z lower-cased)
    in the texts. A null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit("[A-Za-zÀ-ÿ]+"), F.lit(0))).alias("word"))
    # ``lower`` would also change the accented capitals.
    plain = F.when(F.col("word").rlike("[À-Þ]"), F.translate("word", ascii_uppercase, ascii_lowercase))
    return runs.select("doc_id", plain.otherwise(F.lower("word")).alias("word"))


def reduced(word: Column) -> Column:
    """One symbol for each letter; letters that are not Latin share one."""
    symbols = "".join(SYMBOLS[ord(c) * 7 % len(SYMBOLS)] for c in LETTERS)
    return F.regexp_replace(F.translate(word, LETTERS, symbols), f"[^{SYMBOLS}]", SYMBOLS[0])


def neighbourhood(word: Column) -> Column:
    """The reduced word itself, all words with a symbol less, and all with a
    smaller symbol in one place. Of two neighbours, the longer or greater one
    thus finds the other, which makes each pair once."""
    places = F.sequence(F.lit(1), F.length(word))

    def around(i: Column, middle: Column) -> Column:
        return F.concat(F.substring(word, F.lit(1), i - 1), middle, F.substring(word, i + 1, F.length(word)))

    def lowered(i: Column) -> Column:
        smaller = F.filter(F.array(*map(F.lit, SYMBOLS)), lambda s: s < F.substring(word, i, F.lit(1)))
        return F.transform(smaller, lambda s: around(i, s))

    shorter = F.transform(places, lambda i: around(i, F.lit("")))
    return F.array_distinct(F.concat(F.array(word), shorter, F.flatten(F.transform(places, lowered))))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n, other and other_n for all pairs of words that differ by exactly
    one letter, each pair once. ``vocabulary`` has distinct words and n."""
    words = vocabulary.select("word", "n", reduced(F.col("word")).alias("reduced"))
    asked = words.select("word", "n", F.posexplode(neighbourhood(F.col("reduced"))).alias("place", "reduced"))
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "reduced")
    # Words with the same reduced word find each other: one of the two ways is enough.
    return asked.join(known, "reduced").where(
        ((F.col("place") > 0) | (F.col("word") < F.col("other"))) & (F.levenshtein("word", "other", 1) == 1)
    ).select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: each word's form, that one's form and so on to the last.
    A form is more frequent than its word, so no chain returns to its start."""
    ways = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        doubled = written(ways.join(further, "root", "left"), "forms")
        if doubled.where("further is not null").isEmpty():
            return ways
        ways = doubled.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n for every distinct word of at
    least ``min_length`` letters that occurs ``min_count`` times.

    ``words`` has a row for each occurrence; null and shorter words don't
    count. A word's form is the most frequent word one letter away (the first
    in code point order among equals), if that is at least ``ratio`` (over 1)
    times as frequent, else null. The root is where the forms end: the word itself if it
    has none. n_near counts the words one letter away.
    """
    vocabulary = written(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                         .where(F.col("n") >= min_count), "vocabulary")
    both_ways = near_words(vocabulary).select(F.inline(F.array(
        F.struct("word", F.col("other").alias("near"), F.col("other_n").alias("near_n")),
        F.struct(F.col("other").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))))
    near = both_ways.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    has_form = -F.col("best.rarity") >= ratio * F.col("n")
    formed = written(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.rarity")).alias("form_n")),
        "forms")
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
