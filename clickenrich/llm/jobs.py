"""The text operators applied to tables in a folder: ``documents``, ``labels``
and ``benchmark``. Each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickenrich.llm import (
    decontaminate,
    licenses,
    lm_scoring,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    secret_scan,
    token_files,
)
from clickenrich.session import shared_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict per document, by thresholds proven on the labels."""
    return quality.judge(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def encode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All texts as coded token files, and what reading them back gives."""
    return stored_tokens(_table(spark, tables_dir, "documents"))


def stored_tokens(docs: DataFrame) -> DataFrame:
    """Token files of ``docs`` in a new folder, read back. The tokenizer is the
    byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    spark = docs.sparkSession
    path = f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}"
    token_files.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return token_files.read_tokens(spark, path)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: leaked words and the items."""
    leaks = decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return leaks.select(
        "doc_id", "n_words", decontaminate.leaked_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices per document."""
    return licenses.scan(_table(spark, tables_dir, "documents"), licenses.templates(spark))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every text, by a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return lm_scoring.score(_table(spark, tables_dir, "documents"), held_out)


def stated_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 and so on for the sources in order, null last."""
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0))
    return docs.select("source").distinct().select(
        "source", F.get(weights, (F.row_number().over(in_order) - 1) % 3).alias("weight"))


def mixed(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The mix of ``docs`` with labelled quality as weight: good documents are
    drawn before unlabelled ones, and those before bad ones."""
    known = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("_labelled")).agg(
        F.max("quality").alias("_quality"))
    weight: Column = F.when(F.col("_quality") == 1, 1.0).when(F.col("_quality") == 0, 0.2).otherwise(0.8)
    weighted = docs.select("doc_id", "source", mixing.word_count().alias("size")).join(
        known, F.col("doc_id") == F.col("_labelled"), "left").withColumn("weight", weight)
    return mixing.mix(weighted, stated_weights(docs), "weight")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes of every document."""
    return mixed(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")).select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size")).alias("taken"))


def _is_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data per document: counts and places of the patterns' finds,
    and all finds with those of the trained model."""
    docs = _table(spark, tables_dir, "documents")
    model = personal_data.train(personal_data.example_lines(docs))
    counts = [F.size(F.filter("strict", partial(_is_kind, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return personal_data.find_personal_data(docs, model).select(
        "doc_id", *counts, F.sha2(personal_data.listed("strict"), 256).alias("base_sha256"),
        personal_data.listed("spans").alias("spans"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(
        _table(spark, tables_dir, "documents"), near_duplicates.Similarity(words=4))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents."""
    return secret_scan.scan(_table(spark, tables_dir, "documents"))
