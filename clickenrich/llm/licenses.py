"""License notices in documents, found by diagonal voting.

Every pair of neighbouring words of a document is looked up among the word
pairs of license templates. A hit votes for a diagonal: the place in the
document where the template would start. The votes of a true copy meet on one
diagonal, or on neighbouring ones where words were added or left out. Merged
diagonals are notices if enough of the template's pairs stand there, word by
word and each counted once.

A phrase is a template that must match in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickenrich.llm.text import PLAIN_WORD, ascii_lower, cut_lineage

PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Short notices and the openings of license texts, by label.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software"""),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at"""),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted"""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]

#: Pairs of these words alone are too common to vote.
FUNCTION_WORDS = ["a", "and", "any", "are", "as", "at", "be", "by", "for", "in", "is", "it", "not", "of", "on", "or",
                  "that", "the", "this", "to", "was", "with", "you"]

#: Template pairs that are sent to every executor; larger tables are joined by hash.
BROADCAST_PAIRS = 100_000


def templates(spark: SparkSession) -> DataFrame:
    """template, label, is_phrase and text of the built-in notices and phrases."""
    rows = [(f"phrase {label}", label, True, text) for label, text in PHRASES.items()]
    rows += [(f"notice {i}", label, False, text) for i, (label, text) in enumerate(NOTICES)]
    return spark.createDataFrame(rows, "template string, label string, is_phrase boolean, text string")


def _pairs(texts: DataFrame) -> DataFrame:
    """Each row once for each of its words: n_words, position, and the pair of
    the word and the next with its hash. A text without words keeps one row."""
    words = F.regexp_extract_all(ascii_lower(F.coalesce("text", F.lit(""))), F.lit(PLAIN_WORD), F.lit(0))
    split = texts.withColumn("words", words).drop("text")
    pairs = F.arrays_zip(F.col("words").alias("w"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("v"))
    return split.select(
        *[c for c in split.columns if c != "words"], F.size("words").cast("long").alias("n_words"),
        F.posexplode_outer(pairs).alias("at", "pair")).withColumn("hash", F.xxhash64("pair.w", "pair.v"))


def find_notices(docs: DataFrame, known: DataFrame, coverage: float = 0.6, drift: int = 3) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words and ``found``, an array of notices with
    template, label, is_phrase, start (the word where the template starts) and
    share (of the template's pairs that were found).

    Diagonals at most ``drift`` words apart are one notice; it counts from a
    share of ``coverage`` on, a phrase at 1. Null texts have no words.
    """
    pairs = cut_lineage(
        _pairs(known).where(~(F.col("pair.w").isin(FUNCTION_WORDS) & F.col("pair.v").isin(FUNCTION_WORDS)))
        .where("pair.v is not null").select("template", "label", "is_phrase", "hash", F.col("at").alias("template_at"),
                                            F.col("pair").alias("template_pair"))
        .withColumn("votes_needed", F.count("*").over(Window.partitionBy("template"))))
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    # The first word's row stays without a match too, so that every document has a row.
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    hits = _pairs(numbered).join(pairs, "hash", "left").where("template is not null or coalesce(at, 0) = 0")
    same_words = F.when(F.col("pair") == F.col("template_pair"), F.col("template_at"))
    diagonals = hits.groupBy("row", "doc_id", "n_words", "template", "label", "is_phrase", "votes_needed",
                             (F.col("at") - F.col("template_at")).alias("start")).agg(
        F.collect_set(same_words).alias("places"))
    by_start = Window.partitionBy("row", "template").orderBy("start")
    apart = F.col("is_phrase") | (F.col("start") - F.lag("start").over(by_start) > drift)
    merged = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("notice", F.sum("new").over(by_start))
        .groupBy("row", "doc_id", "n_words", "template", "label", "is_phrase", "notice")
        .agg(F.max_by("start", F.struct(F.size("places"), -F.col("start"))).alias("start"),
             (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.first("votes_needed")).alias("share")))
    good = (F.col("share") >= F.when(F.col("is_phrase"), 1.0).otherwise(coverage)) & F.col("template").isNotNull()
    # Variants of one notice start at about the same word; the best match stands.
    near = Window.partitionBy("row").orderBy("start").rangeBetween(-drift, drift)
    best = F.max(F.when(good & ~F.col("is_phrase"), F.col("share"))).over(near)
    stands = F.col("is_phrase") | (F.col("share") >= best)
    return merged.withColumn("stands", good & stands).groupBy("row", "doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_list(F.when(F.col("stands"), F.struct("template", "label", "is_phrase", "start", "share")))
        .alias("found"))


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """License labels per document: doc_id, n_words, n_base (places of
    phrases), first_word and last_word (of those), base_labels, labels (with
    those of notices) and score (the best share found, else 0)."""
    base = F.filter("found", lambda x: x["is_phrase"])
    starts = F.transform(base, lambda x: x["start"].cast("long"))

    def names(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")

    return find_notices(docs, known).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), names(base).alias("base_labels"),
        names(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))
