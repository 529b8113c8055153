"""The probability that a visitor comes back within a week.

A logistic regression learns from labelled visits of the past and scores recent
ones. What tells most is how often the visitor came per day since the log
began: plain counts grow with the log, so old and recent visits can't share them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INPUTS = ("visits_a_day", "log_visits_a_day", "is_first", "log_gap", "log_hits", "log_duration", "buyer")


def _hours(start: Column, end: str) -> Column:
    return F.timestamp_diff("SECOND", start, F.col(end)) / 3600.0


def visit_inputs(labelled: DataFrame, log_start: dt.datetime) -> DataFrame:
    """``labelled`` (see ``label_visits``) with the model's inputs. ``log_start``
    is the earliest time in the hit log that ``labelled`` comes from."""
    days = _hours(F.lit(log_start).cast("timestamp_ntz"), "started") / 24 + 2
    earlier = F.col("earlier_visits")
    return labelled.select(
        "*", (earlier / days).alias("visits_a_day"), F.log((earlier + 0.5) / days).alias("log_visits_a_day"),
        (earlier == 0).cast("double").alias("is_first"),
        F.log1p(F.coalesce(_hours(F.col("last_seen"), "started"), F.lit(0.0))).alias("log_gap"),
        F.log1p("hits").alias("log_hits"), F.log1p(_hours(F.col("started"), "ended")).alias("log_duration"),
        F.col("converted").cast("double").alias("buyer"))


def train_returns(labelled: DataFrame, log_start: dt.datetime) -> PipelineModel | None:
    """The model of all ``labelled`` visits with a known outcome; None without any."""
    known = visit_inputs(labelled.where("returned is not null"), log_start).withColumn(
        "label", F.col("returned").cast("double"))
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(INPUTS), outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.001, maxIter=50)]).fit(known)


def score_returns(model: PipelineModel, labelled: DataFrame, log_start: dt.datetime) -> DataFrame:
    """``idvisit``, ``returned`` and ``score``, the predicted probability."""
    return model.transform(visit_inputs(labelled, log_start)).select(
        "idvisit", "returned", F.element_at(vector_to_array("probability"), 2).alias("score"))


def log_loss(scored: DataFrame) -> tuple[int, float, float]:
    """Number of scores with a known outcome, their mean log loss, and that of
    giving each the share of true outcomes."""
    def loss(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return F.avg(-F.log(F.when(F.col("returned"), p).otherwise(1 - p)))

    known = scored.where("returned is not null")
    share = known.agg(F.avg(F.col("returned").cast("double"))).first()[0]
    if share is None:
        return 0, math.nan, math.nan
    return tuple(known.agg(F.count("*"), loss(F.col("score")), loss(F.lit(share))).first())
