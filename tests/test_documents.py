"""Document layouts: field names, order and types, and the training records."""

from __future__ import annotations

import json

from clickenrich import jobs
from clickenrich.schema import DOCUMENT_FIELDS
from conftest import tables


def test_document_layout(spark):
    docs = jobs.enrich_hits(spark, tables("sf0.001"))
    assert len(DOCUMENT_FIELDS) == 112 and len(set(DOCUMENT_FIELDS)) == 112
    assert tuple(docs.columns) == DOCUMENT_FIELDS
    types = dict(docs.dtypes)
    assert types["idvisitor"] == "string" and types["config_id"] == "string"
    assert types["server_time"] == "timestamp_ntz" and types["visit_first_action_time"] == "timestamp_ntz"
    assert types["url_prefix"] == "int" and types["idlink_va"] == "bigint"


def test_compat_layout_names_and_local_time(spark):
    docs = jobs.python_compat_documents(spark, tables("sf0.001"))
    assert "location_ip " in docs.columns and "event_categoryn_type" in docs.columns
    rows = docs.select("visitor_localtime", "visit_first_action_time").collect()
    assert all(r[0] == r[1] for r in rows)
    assert docs.count() == docs.select("msg_id").distinct().count()
