"""Laws of the jobs that repair logs and tables, on small logs made up for the tests."""

import json

from rowtide.operators import replicas as RP
from rowtide.plans import replication
from rowtide.session import load, work_dir
from tests.bags import spark_rows
from tests.logs import DEPT_TOPIC, T0, envelope, flat, frame, tomb


def saved_log(spark, rows):
    path = work_dir(spark, "test-log")
    frame(spark, rows).write.parquet(f"{path}/change_log.parquet")
    return path


def test_replay_of_an_erased_log_gives_the_same_tables(spark, data_root):
    source, path = f"{data_root}/odd", work_dir(spark, "test-erased")
    replication.erase_deleted_rows(spark, source).write.parquet(f"{path}/change_log.parquet")
    for job in (replication.replicate_person, replication.replicate_emp):
        assert spark_rows(job(spark, path)) == spark_rows(job(spark, source))
    assert spark_rows(replication.erase_deleted_rows(spark, path)) == spark_rows(load(spark, path, "change_log"))


def test_nothing_of_a_deleted_row_remains(spark):
    row = {"deptno": 7, "dname": "SECRET", "loc": "X"}
    rows = [flat(1, 5, "r", "Secret", "S", "s@x.test"), tomb(3, 5), flat(4, 5, "c", "New", "N", "n@x.test"), flat(2, 5, "u", "Secret", "Late", "l@x.test"),
            envelope(5, 7, "c", after=row), envelope(6, 7, "d", before=row), tomb(6, 7, DEPT_TOPIC, "deptno"),
            (7, "pgsrc.public.person", '{"id":9}', '{"first_name":"Secr', None, T0), (8, "__heartbeat.pgsrc", "x", "y", None, T0)]
    left = replication.erase_deleted_rows(spark, saved_log(spark, rows)).collect()
    assert sorted((r["pos"], r["value"] is None) for r in left) == [(3, True), (4, False), (6, True), (6, True), (8, False)]
    assert not any("SECR" in (r["value"] or "").upper() for r in left)


def test_only_unreadable_newest_changes_are_fetched_again(spark):
    broken = lambda pos, pid, value='{"first_name":"A': (pos, "pgsrc.public.person", json.dumps({"id": pid}), value, None, T0)
    rows = [flat(1, 1, "r", "a", "b", "c"), broken(2, 1), broken(3, 2, ""), flat(4, 3, "r", "a", "b", "c"), broken(4, 3), broken(5, 4), flat(6, 4, "u", "a", "b", "c"), broken(7, None)]
    path = saved_log(spark, rows)
    people = spark.createDataFrame([(1, "Ada", "L", "a@x.test", T0), (3, "no", "no", "no", T0)], "id long, first_name string, last_name string, email string, updated_at timestamp")
    people.write.parquet(f"{path}/person_src.parquet")
    got = {tuple(r) for r in replication.refetch_unreadable_people(spark, path).collect()}
    assert got == {(1, 2, False, "Ada", "L", "a@x.test"), (2, 3, True, None, None, None)}


def test_an_empty_secondary_lacks_every_live_row(spark):
    members = spark.createDataFrame([("a", "g", "PRIMARY"), ("b", "g", "SECONDARY"), ("c", "other", "SECONDARY")], "replica_id string, group_id string, role_desc string")
    held = spark.createDataFrame([("a", 1, 5, False, "x"), ("a", 2, 6, True, "y"), ("c", 1, 1, False, "z")], "replica_id string, id long, _pos long, _deleted boolean, name string")
    assert [tuple(r) for r in RP.failover_loss(members, held, ["id"], ["name"]).collect()] == [("a", "b", 1, "insert", 5, "x")]
