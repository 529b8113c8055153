"""Late hits against a brute-force scan of each visit in id order."""

from __future__ import annotations

from clickenrich.operators.snapshots import hit_order_lateness
from clickenrich.sources.tables import read_table
from conftest import tables


def _brute(rows):
    by_visit = {}
    for idlink_va, idvisit, t in sorted(set(rows)):
        by_visit.setdefault(idvisit, []).append((idlink_va, t))
    late = {}
    for hits in by_visit.values():
        latest = None
        for idlink_va, t in hits:
            if latest is not None and t < latest:
                late[idlink_va] = (latest - t).total_seconds()
            latest = t if latest is None else max(latest, t)
    return late


def test_lateness_matches_brute_force(spark):
    for scale, hits_per_range in (("sf0.01", 10), ("sf0.01", 100_000), ("odd", 30)):
        hits = read_table(spark, tables(scale), "hits")
        rows = [tuple(r) for r in hits.select("idlink_va", "idvisit", "server_time").collect()]
        got = {r.idlink_va: r.lateness_seconds for r in hit_order_lateness(hits, hits_per_range).collect()}
        assert got == _brute(rows)
        assert got
