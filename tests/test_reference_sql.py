"""Every query with reference SQL returns exactly the rows DuckDB computes."""

from __future__ import annotations

import pytest

from clickenrich import jobs
from clickenrich.operators.reference_sql import queries_with_reference_sql, reference_sql
from conftest import tables
from oracle import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query", queries_with_reference_sql())
def test_query_matches_reference(spark, query, scale):
    tables_dir = tables(scale)
    df = getattr(jobs, query)(spark, tables_dir)
    assert_same_rows(df, tables_dir, reference_sql(query))
