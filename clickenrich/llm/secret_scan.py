"""Leaked credentials in texts, with false alarms removed by a random forest.

A candidate is a long run of characters that a credential may have. Most are
file names, identifiers or just long words. The forest tells them apart by the
candidate's length and mix of characters, how much of it common words cover,
whether it reads like a path, and the words around it. It learns from labelled
findings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickenrich.llm.text import SPACE, drawn
from clickenrich.session import written

CANDIDATE = r"[A-Za-z0-9+/=_.\-]{16,}"
#: Names of things that hold a credential.
SECRET_NAMES = r"(?i)(secret|token|passw(or)?d|passwd|api_?key|access_?key|auth|credential|private_?key)"


@dataclass(frozen=True)
class ForestOptions:
    """``examples`` bounds the labelled findings of each class that are used."""

    examples: int = 10_000
    trees: int = 20
    depth: int = 6
    least_probability: float = 0.5


def common_words(docs: DataFrame, most: int = 300) -> list[str]:
    """The most frequent words of three to eight letters in all texts."""
    words = docs.select(F.explode(F.split("text", f"[{SPACE}]+")).alias("word")).where(
        F.length("word").between(3, 8)).groupBy("word").count()
    rows = words.where(F.col("word").rlike("^[a-z]+$")).orderBy(F.desc("count"), "word").limit(most)
    return [r.word for r in rows.collect()]


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id, at (number of the word, from 0), candidate, lead (the word's
    characters before it), before (the two words before) and after.

    A word without spaces, such as a URL or dense JSON, may hold many. The lead
    then starts with the candidate before, and only the first and the last one
    have words before and after: what is kept grows with the text alone.
    """
    split = docs.select("doc_id", F.split("text", f"[{SPACE}]+").alias("words"))
    long_words = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.length(F.get("words", i)) >= 16)
    found = split.where("words is not null").select("doc_id", "words", F.explode(long_words).alias("at"))

    def word(step: int) -> Column:
        return F.coalesce(F.get("words", F.col("at") + step), F.lit(""))

    matches = F.regexp_extract_all(word(0), F.lit(CANDIDATE), F.lit(0))
    parts = F.arrays_zip(
        matches.alias("candidate"), F.concat(F.array(F.lit("")), matches).alias("previous"),
        F.regexp_extract_all(word(0), F.lit(rf"(?s)\G(.*?){CANDIDATE}"), F.lit(1)).alias("gap"),
        F.array(F.concat_ws(" ", word(-2), word(-1))).alias("before"),
        F.concat(F.array_repeat(F.lit(""), F.size(matches) - 1), F.array(word(1))).alias("after"))
    return found.select("doc_id", "at", F.inline(parts)).where("candidate != ''").select(
        "doc_id", "at", "candidate", F.concat("previous", "gap").alias("lead"),
        F.coalesce("before", F.lit("")).alias("before"), "after")


def measured(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """The candidates with the forest's inputs, all numbers."""
    text, size = F.col("candidate"), F.length("candidate")

    def share(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / size

    # A candidate may hold its own name, as in token=...
    lead = F.concat("lead", F.regexp_extract(text, "^(.*=)[^=]", 1))
    rest = F.regexp_replace(F.lower(text), "|".join(sorted(dictionary, key=len, reverse=True)) or "$", "")
    inputs = {
        "length": size,
        "transitions": share("(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "hex": share("[0-9a-f]"),
        "kinds": F.size(F.array_distinct(F.split(text, ""))) / size,
        "covered": 1 - F.length(rest) / size,
        "slashes": share("/"),
        "dots": share("[.]"),
        "named": F.concat_ws(" ", "before", lead).rlike(SECRET_NAMES),
        "assigned": F.concat("before", lead).rlike("[=:]"),
        "quoted": F.col("lead").rlike("[\"'`]$"),
        "plain_after": F.col("after").rlike("^[a-z]+[.,]?$"),
    }
    return found.select("*", *[v.cast("double").alias(f"x_{k}") for k, v in inputs.items()])


def labelled_by_name(found: DataFrame) -> DataFrame:
    """Findings whose surroundings settle them, as a labelled table: a quoted
    value assigned to a credential's name is one (1), a run of letters in a
    sentence is none (0)."""
    given = (F.col("x_named") > 0) & (F.col("x_assigned") > 0) & (F.col("x_quoted") > 0) & (F.col("x_digits") > 0)
    plain = F.col("candidate").rlike("^[A-Za-z]+[.]?$") & (F.col("x_named") == 0)
    return found.withColumn("label", F.when(given, 1.0).when(plain, 0.0)).where("label is not null")


def train(labelled: DataFrame, options: ForestOptions = ForestOptions()) -> PipelineModel | None:
    """The forest for measured candidates with a ``label``, or None if they
    are all of one class. The sample depends on the rows alone."""
    secrets, others = (drawn(labelled.where(F.col("label") == label), options.examples, ("doc_id", "at"), ("candidate", "lead"))
                       for label in (1, 0))
    sample = written(secrets.union(others), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    inputs = [c for c in sample.columns if c.startswith("x_")]
    forest = RandomForestClassifier(numTrees=options.trees, maxDepth=options.depth, seed=7, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), forest]).fit(sample)


def scan(docs: DataFrame, options: ForestOptions = ForestOptions(), labelled: DataFrame | None = None) -> DataFrame:
    """doc_id, at, candidate and probability of all findings that stand.

    ``labelled`` has doc_id, at, candidate and label (1 a secret, 0 none) of
    reviewed findings; without it, those that their surroundings settle are used. With
    examples of one class only nothing can be learnt, and findings stand if
    they are assigned to a credential's name. Null texts have no findings.
    """
    found = written(measured(candidates(docs), common_words(docs)), "secret-candidates")
    known = labelled_by_name(found) if labelled is None else found.join(
        labelled.groupBy("doc_id", "at", "candidate").agg(F.max("label").cast("double").alias("label")),
        ["doc_id", "at", "candidate"])
    model = train(known, options)
    if model is None:
        judged = found.withColumn("probability", F.col("x_named") * F.col("x_assigned"))
    else:
        judged = model.transform(found).withColumn("chance", vector_to_array("probability")[1]) \
            .drop("probability").withColumnRenamed("chance", "probability")
    return judged.where(F.col("probability") >= options.least_probability).select(
        "doc_id", F.col("at").cast("long").alias("at"), "candidate", "probability")
