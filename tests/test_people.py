"""Visitors linked by logins, with chains, odd logins and large groups."""

from __future__ import annotations

import os

from clickenrich.operators.people import link_visitors
from clickenrich.session import passing_tables, shared_dir, written

HITS, VISITS = "idvisitor binary", "idvisitor binary, user_id string"


def _id(n: int) -> bytes:
    return n.to_bytes(8, "big")


def _people(spark, hits: list[int], visits: list[tuple[int, str | None]]) -> dict[str, tuple[str, int]]:
    found = link_visitors(spark.createDataFrame([(_id(n),) for n in hits], HITS),
                          spark.createDataFrame([(_id(n), login) for n, login in visits], VISITS)).collect()
    assert len({r.idvisitor for r in found}) == len(found)
    return {r.idvisitor: (r.person_id, r.visitors) for r in found}


def test_chains_of_logins_are_one_person(spark):
    chain = [(n + i, f"login {n}") for n in range(100, 140) for i in (0, 1)]
    found = _people(spark, [7], chain[::-1] + chain[:9])
    assert found == {str(n): ("100", 41) for n in range(100, 141)} | {"7": ("7", 1)}


def test_ids_are_ordered_by_unsigned_value(spark):
    high = 2**63 + 5
    found = _people(spark, [], [(high, "É@x"), (9, " é@X\t"), (10, "other")])
    assert found == {str(high): ("9", 2), "9": ("9", 2), "10": ("10", 1)}


def test_missing_logins_link_nobody(spark):
    found = _people(spark, [1, 1], [(1, None), (2, None), (3, ""), (4, " \n"), (5, "  ")])
    assert found == {str(n): (str(n), 1) for n in range(1, 6)}


def test_a_login_shared_by_many(spark):
    found = _people(spark, [], [(n, "guest") for n in range(3, 3000)] + [(2999, "a"), (1, "a")])
    assert set(found.values()) == {("1", 2998)}


def test_ids_that_are_null_or_too_long_are_left_out(spark):
    rows = spark.createDataFrame([(None, "a"), (b"", "a"), (b"123456789", "a"), (b"\x05", "a")], VISITS)
    found = link_visitors(spark.createDataFrame([], HITS), rows).collect()
    assert [tuple(r) for r in found] == [("5", "5", 1)]


def test_passing_tables_are_removed(spark):
    rows = spark.range(5)
    kept = written(rows, "test")
    with passing_tables(spark):
        passing = written(rows, "test")
        files = passing.inputFiles()
        assert passing.count() == 5
    assert kept.count() == 5
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)
    assert shared_dir(spark) in files[0]
