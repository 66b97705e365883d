"""Histories, gaps in the log, replicas and resumed loads keep the promises of their docstrings. All records are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rowtide.operators import changes as C
from rowtide.operators import history as H
from rowtide.operators import ordered, replicas
from rowtide.operators import records as R
from rowtide.operators import tables as T
from rowtide.plans import replication
from rowtide.specs import DEPT, PERSON
from tests.bags import spark_rows
from tests.logs import envelope, flat, frame, tomb


@pytest.fixture()
def many_pieces(monkeypatch):
    """Cut ordered rows into several pieces, as a large table would be."""
    whole = ordered.placed

    def cut(rows, path, order_by=()):
        return whole(rows.repartitionByRange(5, *order_by).sortWithinPartitions(*order_by), path)

    for module in (H, C, T):
        monkeypatch.setattr(module, "placed", cut)


def test_history_agrees_with_the_table_at_any_position(spark, data_root, many_pieces):
    data_dir = f"{data_root}/sf0.001"
    history = replication.person_history(spark, data_dir).cache()
    assert spark_rows(history.where("to_pos IS NULL").drop("from_pos", "to_pos")) == spark_rows(replication.replicate_person(spark, data_dir))
    for share in (0.2, 0.7):
        pos = history.approxQuantile("from_pos", [share], 0.0)[0]
        assert spark_rows(H.as_of(history, int(pos))) == spark_rows(replication.person_as_of_position(spark, data_dir, int(pos)))


def test_versions_of_a_row(spark, many_pieces):
    log = [flat(1, 1, "c", "Ana"), flat(2, 1, "u", "Ana"), flat(3, 1, "u", "ana"), tomb(4, 1), tomb(5, 1), flat(6, 1, "c", "ana"),
           flat(3, 1, "u", "ana"), tomb(7, 2), flat(8, 3, "c")]
    got = H.row_history(C.changes_from_rows(R.decode(frame(spark, log)), PERSON), "id").collect()
    assert sorted((r["id"], r["first_name"], r["from_pos"], r["to_pos"] or 0) for r in got if r["id"] == 1) == [
        (1, "Ana", 1, 3), (1, "ana", 3, 4), (1, "ana", 6, 0)]
    assert [(r["first_name"], r["from_pos"], r["to_pos"]) for r in got if r["id"] == 3] == [(None, 8, None)]
    assert {r["id"] for r in got} == {1, 3}


def test_lost_changes_equal_a_plain_search_on_a_hot_key(spark, many_pieces):
    row, log, want = None, [], []
    for pos in range(1, 400):
        key, new = (1, {"deptno": 1, "dname": f"d{pos // 3}", "loc": None}) if pos % 9 else (pos, {"deptno": pos, "dname": "x"})
        if key != 1:
            log.append(envelope(pos, key, "c", after=new))
            continue
        if pos % 50 == 1:  # This record never reached the log.
            row = new
            continue
        op = "c" if row is None else "d" if pos % 40 == 0 else "u"
        log.append(envelope(pos, key, op, before=row, after=None if op == "d" else new))
        row = None if op == "d" else new
    last, previous = None, None
    for pos, _, k, value, *_ in log:
        if k != '{"deptno": 1}':
            continue
        v = json.loads(value)
        if (v["op"] in "ud" and v["before"] != last) or (v["op"] == "c" and last is not None):
            want.append((pos, v["op"], previous))
        last, previous = v["after"], pos
    decoded = R.decode(frame(spark, log + log[:50]).repartition(3))
    got = H.lost_changes(H.change_chain(decoded, DEPT)).collect()
    assert sorted((r["pos"], r["op"], r["previous_pos"] or 0) for r in got) == sorted((p, o, q or 0) for p, o, q in want)
    assert len(want) == 3


def test_schema_versions_alternate_across_pieces(spark, many_pieces):
    log = [flat(pos, pos, "c", "A", **({"unit": 1} if pos // 2 % 2 else {})) for pos in range(60)]
    got = C.schema_history(R.decode(frame(spark, log))).orderBy("version").collect()
    assert [(r["version"], r["first_pos"], r["last_pos"]) for r in got] == [(i + 1, 2 * i, 2 * i + 1) for i in range(30)]
    assert [(r["added"], r["dropped"]) for r in got[:3]] == [([], []), (["unit"], []), ([], ["unit"])]


def test_catching_up_twice_changes_nothing(spark):
    held = spark.createDataFrame(
        [("a", 1, "stale", 5, False), ("a", 2, "same pos", 7, False), ("a", 3, "gone", 9, True), ("a", 4, "only here", 1, False), ("x", 1, "no member", 1, False)],
        "replica_id STRING, id BIGINT, name STRING, _pos BIGINT, _deleted BOOLEAN")
    changes = spark.createDataFrame(
        [(1, "new", 6, False), (2, "other", 7, False), (3, "old", 8, False), (5, None, 3, True)], "id BIGINT, name STRING, _pos BIGINT, _deleted BOOLEAN")
    once = replicas.catch_up(held, changes, ["a", "b"], ["id"])
    rows = {(r["replica_id"], r["id"]): (r["name"], r["_pos"], r["_deleted"]) for r in once.collect()}
    assert rows == {
        ("a", 1): ("new", 6, False), ("a", 2): ("same pos", 7, False), ("a", 3): ("gone", 9, True), ("a", 4): ("only here", 1, False), ("a", 5): (None, 3, True),
        ("b", 1): ("new", 6, False), ("b", 2): ("other", 7, False), ("b", 3): ("old", 8, False), ("b", 5): (None, 3, True)}
    assert spark_rows(replicas.catch_up(once, changes, ["a", "b"], ["id"])) == spark_rows(once)


def test_a_resumed_load_counts_repeated_rows(spark, many_pieces):
    source = spark.createDataFrame([(i, "a", None) for i in range(40)] + [(50, "b", dt.datetime(2025, 1, 1)), (51, None, None)], "source_id BIGINT, t STRING, d TIMESTAMP_NTZ")
    target = spark.createDataFrame([("a", None)] * 15 + [("c", None)] + [("b", dt.datetime(2025, 1, 1))] * 3, "t STRING, d TIMESTAMP_NTZ")
    lacking = T.not_yet_loaded(source, target, ["t", "d"], "source_id")
    assert sorted(r["source_id"] for r in lacking.collect()) == [*range(15, 40), 51]
    assert T.not_yet_loaded(source, target.unionByName(lacking.select("t", "d")), ["t", "d"], "source_id").count() == 0
    assert T.not_yet_loaded(source.where(F.lit(False)), target, ["t", "d"], "source_id").count() == 0
