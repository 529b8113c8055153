"""Plan shape: no Python in the hot path, no pair-producing joins, narrow
scans with pushed filters, one dictionary broadcast reused by every role."""

from __future__ import annotations

import contextlib
import io

from clickenrich import jobs
from conftest import tables


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrichment_plan(spark):
    plan = _plan(jobs.enrich_hits(spark, tables("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # One dictionary scan per side of the document (hits and visits), reused by all roles.
    dictionary_scans = [line for line in plan.splitlines()
                        if "ReadSchema: struct<idaction:bigint,name:string,type:int,url_prefix:int>" in line]
    assert 1 <= len(dictionary_scans) <= 2


def test_match_reads_two_hit_columns(spark):
    plan = _plan(jobs.match_hits(spark, tables("sf0.01")))
    assert "ReadSchema: struct<idlink_va:bigint,kafka_push_uuid:string>" in plan
    assert "PushedFilters: [IsNotNull(kafka_push_uuid)]" in plan
    assert "ReadSchema: struct<msg_id:bigint,value:string>" in plan
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
