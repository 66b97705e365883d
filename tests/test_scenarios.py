"""Edge cases of replication, loading and queries on small logs and tables built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rowtide.operators import changes as C
from rowtide.operators import records as R
from rowtide.operators import relational as Q
from rowtide.operators import tables as T
from rowtide.plans import replication
from rowtide.plans.replication import quarantine_rows, replicate, settle_targets, routed_changes
from rowtide.specs import DEPT, DREAM_ADDRESS, EMP, INITIAL_TEST, PERSON
from tests.logs import PERSON_TOPIC, T0, envelope, flat, frame, seeded_log, tomb


def live_person(spark, rows):
    decoded = R.decode(frame(spark, rows))
    return C.live(C.apply_changes(C.changes_from_rows(decoded, PERSON), PERSON.keys))


def ids(df, col="id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_seed_insert_update_delete(spark):
    rows = seeded_log() + [flat(10, 10, "c", "Ivo", "Jo", "ivo@x.test"), flat(11, 8, "u", "Eve", "Fo", "new@x.test"), tomb(12, 10)]
    out = live_person(spark, rows)
    assert ids(out) == list(range(1, 10))
    assert out.where("id = 8").first()["email"] == "new@x.test"
    assert out.where("id = 2").first()["last_name"] == "Ng "


def test_delete_of_absent_key_does_nothing(spark):
    assert ids(live_person(spark, seeded_log() + [tomb(12, 10)])) == list(range(1, 10))


def test_late_old_update_never_revives_a_deleted_row(spark):
    late = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
    rows = seeded_log() + [tomb(20, 3), flat(15, 3, "u", "Old", "Row", "old@x.test", arrived=late)]
    assert 3 not in ids(live_person(spark, rows))


def test_reinsert_after_delete_revives(spark):
    rows = seeded_log() + [tomb(20, 3), flat(21, 3, "c", "New", "Row", "n@x.test")]
    assert live_person(spark, rows).where("id = 3").first()["first_name"] == "New"


def test_replay_and_redelivery_give_same_table(spark):
    rows = seeded_log() + [flat(11, 8, "u", "Eve", "Fo", "new@x.test"), tomb(12, 9)]
    once = live_person(spark, rows).collect()
    twice = live_person(spark, rows + rows[::-1]).collect()
    assert sorted(once) == sorted(twice)


def test_malformed_payload_is_rejected_never_a_tombstone(spark):
    # Made-up broken payloads: a cut-off object, an empty value, a non-object key and a missing key.
    bad = [(30, "pgsrc.public.person", '{"id":2}', '{"id":2,"first_na', None, dt.datetime(2026, 3, 2)),
           (31, "pgsrc.public.person", '{"id":3}', "", None, dt.datetime(2026, 3, 2)),
           (32, "pgsrc.public.person", "[4]", '{"id":4}', None, dt.datetime(2026, 3, 2)),
           (33, "pgsrc.public.person", None, None, None, dt.datetime(2026, 3, 2))]
    decoded = R.decode(frame(spark, seeded_log() + bad))
    reasons = {r["pos"]: r["reason"] for r in R.malformed(decoded).collect()}
    assert reasons == {30: "bad_value", 31: "bad_value", 32: "bad_key", 33: "no_key"}
    out = C.live(C.apply_changes(C.changes_from_rows(decoded, PERSON), PERSON.keys))
    assert ids(out) == list(range(1, 10))
    assert quarantine_rows(decoded).count() == 4


def test_unwrap_twice_equals_once(spark):
    rows = [envelope(1, 1, "r", after={"deptno": 1, "dname": "A", "loc": "X"}),
            envelope(2, 1, "d", before={"deptno": 1, "dname": "A", "loc": "X"}), tomb(2, 1, "mssrc.salesdb.dbo.dept", "deptno")]
    decoded = R.decode(frame(spark, rows))
    once = R.unwrap(decoded).select("pos", "row", "tombstone").collect()
    twice = R.unwrap(R.unwrap(decoded)).select("pos", "row", "tombstone").collect()
    assert sorted(once, key=str) == sorted(twice, key=str)
    assert len(once) == 2


def test_new_field_stops_target_and_leaves_it_unchanged(spark, scratch):
    rows = [envelope(1, 1, "r", after={"deptno": 1, "dname": "A", "loc": "X"}),
            envelope(2, 2, "c", after={"deptno": 2, "dname": "B", "loc": None}),
            envelope(3, 1, "u", after={"deptno": 1, "dname": "A2", "loc": "X", "budget": 5}),
            envelope(4, 2, "u", after={"deptno": 2, "dname": "B2", "loc": "Y"})]
    res = replicate(spark, R.decode(frame(spark, rows)), DEPT, "test-dept", deletes=False, frozen=True)
    assert res.stopped_at == 3
    got = {r["deptno"]: (r["dname"], r["loc"]) for r in res.target.collect()}
    assert got == {1: ("A", "X"), 2: ("B", None)}


def test_deletes_off_ignores_tombstones(spark):
    rows = [envelope(1, 1, "r", after={"deptno": 1, "dname": "A", "loc": "X"}),
            envelope(2, 1, "d", before={"deptno": 1, "dname": "A", "loc": "X"}), tomb(2, 1, "mssrc.salesdb.dbo.dept", "deptno")]
    ch = C.changes_from_rows(R.decode(frame(spark, rows)), DEPT)
    assert ids(C.apply_changes(ch, DEPT.keys, deletes=False), "deptno") == [1]
    assert ids(C.live(C.apply_changes(ch, DEPT.keys)), "deptno") == []


def test_equal_ids_in_two_topics_stay_apart(spark):
    addr = (5, "pgsrc.public.dream_address", '{"id":1}',
            '{"id":1,"street_name":"Elm ","street_number":3,"street_type":"STREET","city":"C","state":"ma","zip":1,"__op":"c"}',
            None, dt.datetime(2026, 3, 2))
    state, stops = settle_targets(routed_changes(frame(spark, seeded_log() + [addr])))
    got = sorted((r["target"], r["id"]) for r in C.live(state).collect())
    assert ("dream_address", 1) in got and ("person", 1) in got
    assert stops.count() == 0


def test_net_changes_cases(spark):
    a = {"deptno": 1, "dname": "A", "loc": "X"}
    rows = [envelope(1, 1, "c", after=a), envelope(2, 1, "d", before=a),  # cancels out
            envelope(3, 2, "c", after=a), envelope(4, 2, "u", after=a),  # insert
            envelope(5, 3, "u", after=a), envelope(6, 3, "d", before=a),  # delete
            envelope(7, 4, "u", after=a)]  # update
    out = C.net_changes(R.decode(frame(spark, rows)))
    assert {r["key_id"]: r["change"] for r in out.collect()} == {2: "insert", 3: "delete", 4: "update"}


def test_capture_then_apply_gives_new_version(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id BIGINT, v STRING")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (4, "d"), (3, None)], "id BIGINT, v STRING")
    ev = C.capture(old, new, ["id"])
    assert {r["id"]: r["op"] for r in ev.collect()} == {2: "u", 4: "c"}
    assert sorted(C.apply_events(old, ev, ["id"]).collect()) == sorted(new.collect())


def test_conform_reports_every_reason(spark):
    # Made-up backup rows breaking each declared rule.
    rows = [(1, None, "d", None, dt.datetime(2025, 1, 1)), (2, "x" * 51, "d" * 501, "{6F9619FF-8B86-D011-B42D-00C04FC964FF}", None),
            (3, "ok ", "ok", "6f9619ff-8b86-d011-b42d-00c04fc964ff", dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "source_id BIGINT, name_test STRING, desc_test STRING, guid_for_test STRING, insert_date TIMESTAMP_NTZ")
    valid, rejected = T.conform(df, INITIAL_TEST)
    assert ids(valid, "source_id") == [3]
    got = {r["source_id"]: r["reasons"] for r in rejected.collect()}
    assert got == {1: ["name_test_null"], 2: ["desc_test_too_long", "guid_malformed", "insert_date_null", "name_test_too_long"]}


def test_key_violations_within_load_and_against_existing(spark):
    load = spark.createDataFrame([(1,), (1,), (None,), (2,), (3,)], "id BIGINT")
    existing = spark.createDataFrame([(1,), (3,)], "id BIGINT")
    got = sorted((r["id"] or -1, r["problem"], r["rows"]) for r in T.key_violations(load, "id", existing).collect())
    assert got == [(-1, "null", 1), (1, "duplicate", 2), (1, "exists", 2), (3, "exists", 1)]


def test_identity_is_dense_and_ordered_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    out = T.assign_identity(df, ["k"], last_id=41, partitions=7).orderBy("k").collect()
    assert [r["id"] for r in out] == list(range(42, 42 + 5000))


def test_identity_fails_past_the_maximum(spark):
    with pytest.raises(Exception):
        T.assign_identity(spark.range(3), ["id"], last_id=2147483646, partitions=2).collect()


def test_top_id_is_never_reused(spark):
    rows = T.insert_values(spark, [("A", "B", "c")], ["first_name", "last_name", "email"], "first_name STRING, last_name STRING, email STRING")
    assert T.number_after(rows, 10).first()["id"] == 11


def test_update_and_delete_treat_null_predicates_as_false(spark):
    df = spark.createDataFrame([(1, 5), (2, None)], "id BIGINT, u BIGINT")
    assert sorted(T.update(df, F.col("u") == 5, {"id": F.lit(9)}).collect()) == [(2, None), (9, 5)]
    assert ids(T.delete(df, F.col("u") == 5)) == [2]


def test_insert_if_absent_is_idempotent(spark):
    target = spark.createDataFrame([(1, "old")], "id BIGINT, v STRING")
    rows = spark.createDataFrame([(1, "new"), (2, "two")], "id BIGINT, v STRING")
    once = T.insert_if_absent(target, rows, ["id"])
    assert sorted(once.collect()) == [(1, "old"), (2, "two")]
    assert sorted(T.insert_if_absent(once, rows, ["id"]).collect()) == sorted(once.collect())


def test_unions_differ_when_names_repeat(spark):
    users = spark.createDataFrame([(1, "a", 120), (2, "a", 160), (3, "A ", 170), (4, None, 110), (5, None, 190)],
                                  "Id BIGINT, DisplayName STRING, Reputation INT")
    d = Q.names_in_bands(users, [(100, 150), (151, 200)], True)
    a = Q.names_in_bands(users, [(100, 150), (151, 200)], False)
    got = {r["DisplayName"]: (r["left_count"], r["right_count"]) for r in Q.result_diff(d, a).collect()}
    assert got == {"a": (1, 2), None: (1, 2)}
    groups = {r["name"]: r["users"] for r in Q.collated_groups(users, "DisplayName", "name", "users").collect()}
    assert groups == {"a": 3}


def test_probe_reads_no_rows_and_fails_on_missing_table(spark, scratch):
    df = spark.createDataFrame([(1,)], "id BIGINT")
    assert T.probe(df).count() == 0
    with pytest.raises(Exception):
        T.probe(spark.read.parquet(f"{scratch}/missing")).count()


def test_copy_table_fails_when_table_exists(spark, scratch):
    df = spark.createDataFrame([(1,)], "id BIGINT")
    T.copy_table(df, f"{scratch}/t")
    with pytest.raises(Exception):
        T.copy_table(df, f"{scratch}/t")


def test_avro_round_trip_keeps_types_and_headers(spark, scratch):
    from rowtide.sources.avro import read_avro, write_avro

    df = R.decode(frame(spark, [envelope(1, 1, "r", after={"deptno": 1, "dname": "A", "loc": "X"})])).select("pos", "headers", "tombstone")
    write_avro(df, f"{scratch}/a")
    back = read_avro(spark, f"{scratch}/a")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert back.collect() == df.collect()


def test_encode_then_decode_round_trips(spark):
    rows = [envelope(1, 1, "r", after={"deptno": 1, "dname": "A", "loc": None}),
            envelope(2, 1, "d", before={"deptno": 1, "dname": "A", "loc": None}), flat(3, 7, "c", "Ana", "Lima ", "a@x.test")]
    decoded = R.decode(frame(spark, rows))
    again = R.decode(R.encode(decoded, {"mssrc.salesdb.dbo.dept": "deptno"}))
    cols = ["pos", "topic", "key_id", "op", "tombstone", "envelope", "row_fields", "source_ts_ms"]
    assert sorted(again.select(*cols).collect()) == sorted(decoded.select(*cols).collect())


def test_create_table_then_insert_select_numbers_after_last_id(spark, scratch):
    import dataclasses
    import uuid

    spec = dataclasses.replace(INITIAL_TEST, name=f"initial_test_{uuid.uuid4().hex[:8]}")
    name = T.create_table(spark, spec, f"{scratch}/t", database="loadtest")
    assert T.create_table(spark, spec, f"{scratch}/t", database="loadtest") == name
    # Made-up backup rows.
    src = spark.createDataFrame(
        [(7, "b", "x", None, dt.datetime(2025, 1, 2)), (3, "a", "y", None, dt.datetime(2025, 1, 1))],
        "src_id BIGINT, name_test STRING, desc_test STRING, guid_for_test STRING, insert_date TIMESTAMP_NTZ")
    cols = ["name_test", "desc_test", "guid_for_test", "insert_date"]
    out = T.insert_select(name, src, cols, spec, ["src_id"], last_id=10)
    assert sorted((r["id"], r["name_test"]) for r in out.collect()) == [(11, "a"), (12, "b")]
    assert dict(out.dtypes)["id"] == "int"


def test_conform_casts_and_pads_char_columns(spark):
    from rowtide.specs import DREAM_ADDRESS

    df = spark.createDataFrame([(1, "ma", "7")], "id BIGINT, state STRING, zip STRING")
    valid, _ = T.conform(df.withColumn("state", F.lit("N")), DREAM_ADDRESS)
    row = valid.first()
    assert row["state"] == "N " and row["zip"] == 7


def test_sort_desc_and_grouped_sum_truncate(spark):
    df = spark.createDataFrame([("a", 3_000_000), ("a", 1), ("b", 1_048_575)], "k STRING, v BIGINT")
    out = Q.sort_desc(Q.grouped_sum(df, ["k"], "v", 1048576, "mb"), "mb").collect()
    assert [(r["k"], r["mb"]) for r in out] == [("a", 2), ("b", 0)]


def test_project_resolves_names_without_case_and_renames(spark):
    df = spark.createDataFrame([(1, "hello", 5)], "Id INT, Text STRING, Score INT")
    out = Q.project(df, ["text", "Score"], {"Score": "points"})
    assert out.columns == ["text", "points"]
    assert out.first()["text"] == "hello"


def test_replica_checksums_agree_with_a_row_by_row_comparison(spark):
    from rowtide.operators import replicas as RP

    # Made-up people; NULLs and a value moved between columns are the odd rows.
    src_rows = [(1, "Ana", "Lima", "a@x.test"), (2, None, "Reis", "b@x.test"), (3, "Rui", None, None), (4, "Eva", "Eva", "e@x.test")]
    source = spark.createDataFrame(src_rows, "id BIGINT, first_name STRING, last_name STRING, email STRING")

    def rep(rid, rows, deleted=()):
        return [(rid, *r, 10, False) for r in rows] + [(rid, *r, 11, True) for r in deleted]

    same = rep("same", list(reversed(src_rows)), deleted=[(9, "Old", "Row", "o@x.test")])
    changed = rep("changed", [src_rows[0], (2, None, "Reis", "B@x.test"), *src_rows[2:]])
    missing = rep("missing", src_rows[:3], deleted=[src_rows[3]])
    swapped = rep("swapped", [*src_rows[:2], (3, None, "Rui", None), src_rows[3]])
    extra = rep("extra", [*src_rows, (5, "New", "Row", "n@x.test")])
    replicas = spark.createDataFrame(
        same + changed + missing + swapped + extra,
        "replica_id STRING, id BIGINT, first_name STRING, last_name STRING, email STRING, _pos BIGINT, _deleted BOOLEAN")
    cols = ["first_name", "last_name", "email"]
    got = {r["replica_id"]: r for r in RP.checksums(source, replicas, ["empty", "same"], ["id"], cols, buckets=4).collect()}

    want = {r for r in src_rows}
    for rid in ["same", "changed", "missing", "swapped", "extra", "empty"]:
        live = {tuple(r[1:5]) for r in same + changed + missing + swapped + extra if r[0] == rid and not r[6]}
        row = got[rid]
        assert row["source_rows"] == len(want) and row["replica_rows"] == len(live), rid
        assert row["in_sync"] == (live == want), rid
        assert (row["differing_buckets"] > 0) == (live != want), rid


def test_replica_checksums_match_the_full_reconcile(spark, data_root):
    from rowtide.plans import replicas as plans

    data_dir = f"{data_root}/sf0.01"
    sums = {r["replica_id"]: r for r in plans.replica_checksums(spark, data_dir).collect()}
    diffs = {r["replica_id"]: r["n"] for r in plans.replica_reconcile(spark, data_dir).groupBy("replica_id").count()
             .withColumnRenamed("count", "n").collect()}
    live = {r["replica_id"]: r["count"] for r in spark.read.parquet(f"{data_dir}/person_replica.parquet")
            .where("NOT _deleted").groupBy("replica_id").count().collect()}
    assert set(plans.member_ids(spark, data_dir)) <= set(sums)
    for rid, row in sums.items():
        assert row["replica_rows"] == live.get(rid, 0)
        # A member without rows is all missing; reconcile lists only replicas that hold rows.
        assert row["in_sync"] == (rid in live and diffs.get(rid, 0) == 0)
        assert row["differing_buckets"] <= 64


# Records that do not look as usual. All names and values are made up for the tests.


def raw(pos, topic, key, value):
    return (pos, topic, key, value, None, T0)


def test_flat_records_need_no_metadata_and_only_tombstones_delete(spark):
    rows = [
        raw(1, PERSON_TOPIC, '{"id":1}', '{"id":1,"first_name":"Ana"}'),
        raw(2, PERSON_TOPIC, '{"id":2}', '{"id":2,"first_name":"Bo","__op":"d"}'),
        raw(3, PERSON_TOPIC, '{"id":3}', '{"id":3,"first_name":"Cy"}'), raw(4, PERSON_TOPIC, '{"id":3}', None),
        raw(5, PERSON_TOPIC, '{"other":5}', '{"id":5,"first_name":"Di"}'),
    ]
    decoded = R.decode(frame(spark, rows))
    live = C.live(C.apply_changes(C.changes_from_rows(decoded, PERSON), PERSON.keys))
    assert {(r["id"], r["first_name"]) for r in live.collect()} == {(1, "Ana"), (2, "Bo")}
    keyed = {r["_pos"]: (r["id"], r["_deleted"]) for r in R.keyed_rows(decoded, PERSON).collect()}
    assert keyed == {1: (1, False), 2: (2, False), 3: (3, False), 4: (3, True)}
    assert C.stop_position(decoded, ["id"]).first()["stop_pos"] == 1


def test_records_that_do_not_fit_their_table_are_quarantined(spark):
    sent = '{"before":null,"after":{"empno":%d,"ename":"E","sal":%s},"op":"u","source":{}}'
    topic = EMP.topic
    rows = [
        raw(1, topic, '{"empno":1}', sent % (1, "7685.0")), raw(2, topic, '{"empno":1}', '{"note":"x"}'),
        raw(3, topic, '{"empno":2}', sent % (2, "100")), raw(4, topic, '{"empno":2}', sent % (2, '"much"')),
    ]
    decoded = R.fitting(R.decode(frame(spark, rows)), EMP)
    assert {r["pos"]: r["reason"] for r in decoded.collect()} == {1: None, 2: "no_envelope", 3: None, 4: "bad_field"}
    live = C.live(C.apply_changes(C.changes_from_rows(decoded, EMP), EMP.keys))
    assert {(r["empno"], r["sal"]) for r in live.collect()} == {(1, 7685.0), (2, 100.0)}
    assert '"sal":7685.0' in R.encode(decoded, {topic: "empno"}).where("pos = 1").first()["value"]


def test_only_one_complete_object_is_a_value(spark):
    values = ['{"id":1}', '{"id":1}\n', ' {"id":1} ', '{"id":1}garbage}', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":1', "[1]", "5", ""]
    decoded = R.decode(frame(spark, [raw(i, PERSON_TOPIC, '{"id":1}', v) for i, v in enumerate(values)]))
    assert {r["pos"] for r in decoded.where("reason is null").collect()} == {0, 1, 2}


def test_values_are_never_cut_or_blanked(spark):
    columns = "street_name string, street_number string, street_type string, city string, state string, zip string"
    given = [("a", "1", "b", "c", "MA", "02139"), ("a", "1", "b", "c", "Massachusetts", "1"), ("a", "1", "b", "c", "N", "021AB")]
    valid, rejected = T.conform(spark.createDataFrame(given, columns), DREAM_ADDRESS)
    assert [(r["state"], r["zip"]) for r in valid.collect()] == [("MA", 2139)]
    assert {r["state"]: r["reasons"] for r in rejected.collect()} == {"Massachusetts": ["state_too_long"], "N": ["zip_bad_type"]}


def test_metadata_joins_the_unwrapped_row(spark):
    rows = R.unwrap(R.decode(frame(spark, [envelope(7, 1, "c", None, {"deptno": 1}), envelope(8, 2, "c", None, {})])), metadata=True)
    found = {r["pos"]: json.loads(r["row"]) for r in rows.collect()}
    assert found[7] == {"deptno": 1, "__op": "c", "__table": "dept", "__lsn": 7, "__source_ts_ms": 1772323200007}
    assert set(found[8]) == {"__op", "__table", "__lsn", "__source_ts_ms"}


def test_created_targets_hold_all_values_and_are_created_once(spark, scratch):
    sent = '{"before":null,"after":{"empno":%d,"ename":null,"sal":%s},"op":"c","source":{}}'
    rows = [raw(i, EMP.topic, '{"empno":%d}' % i, sent % (i, sal)) for i, sal in enumerate(["100", "100.5", "null"])]
    frame(spark, rows).write.parquet(f"{scratch}/change_log.parquet")
    suffix = scratch.rsplit("-", 1)[-1]
    first = replication.auto_create_targets(spark, scratch, suffix).collect()
    assert [(r["target"], r["columns"], r["created"], r["rows"]) for r in first] == [("emp", ["empno", "ename", "sal"], True, 3)]
    assert sorted(float(r["sal"]) for r in spark.table(f"emp_{suffix}").where("sal is not null").collect()) == [100.0, 100.5]
    assert [(r["created"], r["rows"]) for r in replication.auto_create_targets(spark, scratch, suffix).collect()] == [(False, 0)]
