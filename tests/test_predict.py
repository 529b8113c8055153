"""The model of returning visitors on the visits it has not seen."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from clickenrich import jobs
from clickenrich.operators import predict
from clickenrich.session import job_dir
from clickenrich.sources.tables import read_table
from conftest import tables


def test_scores_beat_the_plain_share(spark):
    d = tables("sf0.1")
    scored = jobs.predict_returns(spark, d).persist()
    n, loss, plain = predict.log_loss(scored)
    assert n > 1000 and loss < 0.98 * plain
    assert scored.where("score is null or score not between 0 and 1").isEmpty()
    end = read_table(spark, d, "hits").agg(F.max("server_time")).first()[0]
    recent = jobs.label_visits(spark, d).where(F.col("started") > end - dt.timedelta(days=14))
    assert scored.select("idvisit", "returned").exceptAll(recent.select("idvisit", "returned")).isEmpty()
    assert scored.count() == recent.count()
    assert PipelineModel.load(os.path.join(job_dir(spark, "predict_returns", d), "model"))


def test_nothing_to_learn_from(spark, scratch_dir):
    for name in ("hits", "visits"):
        rows = read_table(spark, tables("sf0.001"), name)
        if name == "hits":  # only the last days
            rows = rows.where(F.col("server_time") > F.lit("2026-03-25").cast("timestamp_ntz"))
        rows.write.parquet(f"{scratch_dir}/{name}.parquet")
    assert jobs.predict_returns(spark, scratch_dir).count() == 0
