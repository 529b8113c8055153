"""Both dictionary plans give the same documents."""

from __future__ import annotations

import contextlib
import io
import re
from collections import Counter

from pyspark.sql import functions as F

from clickenrich.operators import enrich
from clickenrich.operators.lookups import BROADCAST, SHUFFLE, dangling_action_keys
from clickenrich.operators.snapshots import current_visits, distinct_hits
from clickenrich.plans.batch import batch_enrich_notifications
from clickenrich.sources.tables import read_table
from conftest import tables
from oracle import normalized


def _tables(spark, scale):
    return [read_table(spark, tables(scale), t) for t in ("hits", "visits", "actions")]


def test_strategies_agree(spark):
    hits, visits, actions = _tables(spark, "odd")
    a = enrich.enrich_hits(hits, visits, actions, strategy=BROADCAST)
    b = enrich.enrich_hits(hits, visits, actions, strategy=SHUFFLE)
    assert a.columns == b.columns
    assert normalized(a.collect()) == normalized(b.collect())


def test_busy_visits_agree(spark, monkeypatch):
    hits, visits, actions = _tables(spark, "sf0.001")
    hits = hits.withColumn("idvisit", F.when(F.col("idlink_va") % 50 > 0, F.col("idvisit")))
    matches = hits.select((F.col("idlink_va") % 7).alias("msg_id"), "idlink_va").distinct()
    matches = matches.union(matches.selectExpr("msg_id + 7", "idlink_va").where("msg_id = 1"))
    want = enrich.enrich_hits(hits, visits, actions, BROADCAST, matches)
    monkeypatch.setattr(enrich, "BUSY_VISIT", 5)
    got = enrich.enrich_hits(hits, visits, actions, SHUFFLE, matches)
    assert normalized(got.select(want.columns).collect()) == normalized(want.collect())


def test_wide_hits_move_once(spark):
    docs = enrich.enrich_hits(*_tables(spark, "sf0.001"), strategy=SHUFFLE)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        docs.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue())
    assert len([columns for columns in moved if "custom_dimension_1" in columns]) == 1


def test_matches_that_know_their_visit_are_not_looked_up(spark):
    hits, visits, actions = _tables(spark, "sf0.001")
    matches = hits.select(F.col("idlink_va").alias("msg_id"), "idlink_va", "idvisit").distinct()
    want = enrich.enrich_hits(hits, visits, actions, BROADCAST, matches)
    got = enrich.enrich_hits(hits, visits, actions, SHUFFLE, matches)
    assert normalized(got.select(want.columns).collect()) == normalized(want.collect())

    notes = read_table(spark, tables("sf0.001"), "notifications")
    plan = batch_enrich_notifications(notes, hits, visits, actions, SHUFFLE)._jdf.queryExecution().optimizedPlan().toString()
    # Message to hit, then at the visit: messages, names (found in the dictionary) and the visit.
    assert len(re.findall(r"Join (?:Inner|LeftOuter)", plan)) == 5


def test_joins_hand_on_few_columns(spark):
    """The hundred fields of a document are laid out once, after the last join."""
    hits, visits, actions = _tables(spark, "sf0.001")
    matches = hits.select(F.col("idlink_va").alias("msg_id"), "idlink_va").distinct()
    steps, widths = [enrich.enrich_hits(hits, visits, actions, SHUFFLE, matches)._jdf.queryExecution().optimizedPlan()], []
    while steps:
        step = steps.pop()
        steps += [step.children().apply(i) for i in range(step.children().size())]
        if step.nodeName() == "Join":
            widths.append(step.output().size())
    assert widths and max(widths) < 10


def test_dangling_counts_agree(spark):
    hits, visits, actions = _tables(spark, "odd")
    h, v = distinct_hits(hits), current_visits(visits)
    assert Counter(map(tuple, dangling_action_keys(h, v, actions, BROADCAST).collect())) == \
        Counter(map(tuple, dangling_action_keys(h, v, actions, SHUFFLE).collect()))


def test_visit_states_are_packed_before_they_are_compared(spark):
    """Else every step of the comparison copies the columns one by one."""
    _, visits, _ = _tables(spark, "sf0.001")
    plan = current_visits(visits)._jdf.queryExecution().optimizedPlan().toString()
    compared = re.search(r"max_by\((.*?), visit_last_action_time", plan)
    assert compared and "struct(" not in compared.group(1)
