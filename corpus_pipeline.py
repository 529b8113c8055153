"""A training corpus out of raw documents, in five stages.

Bad texts go first, then near copies, then texts that repeat test items. The
rest is mixed by source, with repeats, and stored as coded token ids. Every
stage is written as a table before the next one reads it. These tables stay;
what a stage stored on its way to them is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickenrich.llm import decontaminate, jobs, mixing, near_duplicates, quality
from clickenrich.llm.text import without
from clickenrich.session import passing_tables, shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without(docs, quality.judge(docs, labels).where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each document."""
    docs = docs.dropDuplicates(["doc_id", "text"])
    return without(docs, near_duplicates.near_duplicates(docs).where("not kept"))


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of test items: short ones are cut, and texts
    that largely consist of them go as a whole."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix of sources, a row for each time one is taken."""
    return mixing.take(docs, jobs.mixed(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files, as read back: place, length and checksum per document."""
    return jobs.stored_tokens(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_clean),
    ("source mix", mix),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` table; returns the last one's result."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        with passing_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
