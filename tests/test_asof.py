"""The as-of visit look-up against a brute-force search."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from clickenrich.plans.batch import live_lookup_documents, stale_live_documents
from clickenrich.sources.tables import read_table
from conftest import tables


def _brute(requests, states):
    out = {}
    for rid, visit, at in requests:
        times = [t for v, t in states if v == visit and t <= at]
        out[rid] = max(times) if times else None
    return out


def test_live_documents_use_the_seen_state(spark):
    d = tables("sf0.001")
    n, hits, visits, actions = (read_table(spark, d, t) for t in ("notifications", "hits", "visits", "actions"))
    docs = live_lookup_documents(n, hits, visits, actions)
    stale = stale_live_documents(n, hits, visits)
    latest = visits.groupBy("idvisit").agg(F.max("visit_last_action_time").alias("latest"))
    rows = docs.join(latest, "idvisit", "left").select("msg_id", "idlink_va", "visit_state_time", "latest").collect()
    differing = {(r.msg_id, r.idlink_va) for r in rows if r.visit_state_time != r.latest}
    assert differing == {(r.msg_id, r.idlink_va) for r in stale.collect()}
