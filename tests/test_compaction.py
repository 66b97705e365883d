"""Compacted stream targets read as before, whatever arrives later. All records are made up for the tests."""

import pytest
from rowtide.plans.replication import column_sets, target_marks
from tests.logs import envelope, flat, tomb


def dept(pos, key, **fields):
    return envelope(pos, key, "c", after={"deptno": key, "dname": f"d{pos}", **fields})


FIRST = [
    flat(10, 1, "c", "Ana"), flat(11, 2, "c", "Bo"), tomb(12, 2), tomb(13, 9),
    dept(20, 1, loc="x"), dept(22, 1, loc="y"), dept(24, 2, loc="z"),
]
#: What may come after a compaction: each list is one later batch.
LATER = {
    "old updates of a deleted key, newer rows, a new target, and an unknown field above what is settled": [
        flat(11, 2, "u", "Bo"), flat(5, 2, "c", "Old"), flat(14, 9, "c", "Back"), flat(15, 3, "c", "New"),
        dept(30, 1, loc="x", budget=1), dept(31, 2, loc="late"), dept(25, 3, loc="below"),
        (40, "pgsrc.public.dream_address", '{"id":1}', '{"id":1,"zip":5}', None, None)],
    "an unknown field below what is settled": [dept(21, 5, loc="x", budget=1)],
    "an earlier first row with other columns": [envelope(18, 7, "c", after={"deptno": 7, "dname": "only"})],
}


def test_column_sets_hold_what_stops_a_target(spark):
    changes = spark.createDataFrame(
        [("a", 5, ["x"]), ("a", 3, ["x"]), ("a", 4, ["x", "y"]), ("a", 3, None), ("a", 3, ["w"]), ("b", 1, None), ("c", 2, []), ("c", 2, ["x"])],
        "target STRING, _pos BIGINT, row_fields ARRAY<STRING>")
    sets = column_sets(changes)
    assert {(r["target"], str(r["row_fields"]), r["_pos"], r["changes"]) for r in sets.collect()} == {
        ("a", "['x']", 3, 2), ("a", "['x', 'y']", 4, 1), ("a", "None", 3, 1), ("a", "['w']", 3, 1), ("b", "None", 1, 1), ("c", "[]", 2, 1), ("c", "['x']", 2, 1)}
    assert {tuple(r) for r in target_marks(sets).select("target", "first_pos", "stopped_at").collect()} == {("a", 3, 3), ("c", 2, 2)}
