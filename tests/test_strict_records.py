"""Broken records stay out and valid ones stay in. All records are made up for the tests."""

import dataclasses
import datetime as dt
import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.functions.json import key_fields, key_numbers, object_map
from rowtide.operators import changes as C
from rowtide.operators import records as R
from rowtide.operators import tables as T
from rowtide.operators.logstats import dedupe_redeliveries
from rowtide.plans.replication import decoded_records, keyed_rows, replicate, transform_chain
from rowtide.specs import DREAM_ADDRESS, INITIAL_TEST, PERSON
from tests.logs import PERSON_TOPIC, flat, frame, tomb

ADDRESS = {"street_name": "Elm", "street_number": 4, "street_type": "St", "city": "Lowell", "state": "MA", "zip": 1850}


def address(pos, aid, **fields):
    return (pos, DREAM_ADDRESS.topic, json.dumps({"id": aid}), json.dumps({"id": aid, **ADDRESS, **fields}), None, dt.datetime(2026, 3, 1))


@pytest.mark.parametrize("text, fields", [
    ("{'id':1}", None), ('{"id":NaN}', None), ('{"a":1}],"end":1,"x":[{"b":2}', None), ('{"a":1}],"v":[{"b":2}', None),
    ('{"a":1}]', None), ('{"a":1},{"b":1}', None), ('{"a":1} x', None), ("{a:1}", None), ("[]", None), ("null", None), ("", None), (None, None),
    ("{}", {}), ('{"a":{"b":[1, 2]},"c":null}\n', {"a": '{"b":[1,2]}', "c": None}),
])
def test_only_strict_json_objects_are_values(spark, text, fields):
    got = spark.createDataFrame([(text,)], "t STRING").select(object_map("t").alias("m")).first()["m"]
    assert (None if got is None else {k: v and v.replace(" ", "") for k, v in got.items()}) == fields


def test_keys_read_by_pattern_are_read_as_the_parser_does(spark):
    keys = ['{"id":1}', '{"id":-0}', '{"id":-5}', '{"id":01}', '{"id":+1}', '{"id":--5}', '{"id":1.0}', '{"id":1e3}', '{"id":"1"}', '{"id":null}',
            '{"id":999999999999999999}', '{"id":9223372036854775807}', '{"id":9223372036854775808}', '{"id": 1}', '{"id":1}\n', ' {"id":1}',
            '{"id":1}x', '{"id":1}{"b":2}', '{"id":1,"b":2}', '{"":3}', '{"é":3}', '{"a b":3}', "{'id':1}", "{}", "[1]", "1", "", None]
    rows = spark.createDataFrame([(k,) for k in keys], "key STRING").select(
        "key", key_fields("key").alias("fields"), F.map_keys(object_map("key")).alias("parsed_fields"),
        key_numbers("key").alias("numbers"), F.from_json("key", "MAP<STRING,BIGINT>").alias("parsed_numbers")).collect()
    assert [(r["key"], r["fields"], r["numbers"]) for r in rows] == [(r["key"], r["parsed_fields"], r["parsed_numbers"]) for r in rows]
    assert (rows[0]["fields"], rows[0]["numbers"]) == (["id"], {"id": 1})


def test_each_text_is_parsed_a_few_times_at_most(spark, data_root):
    plan = R.decodable(decoded_records(spark, f"{data_root}/sf0.001")).select("topic", "pos", "row_fields")
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("from_json(") <= 6


def test_the_key_comes_from_the_record_key_alone(spark):
    log = frame(spark, [(1, PERSON_TOPIC, '{"id":1}', '{"id":"A7","first_name":"Bo","last_name":"Ng","email":"b@x.test"}', None, None)])
    rows = R.keyed_rows(R.decode(log), PERSON).collect()
    assert [(r["id"], r["first_name"]) for r in rows] == [(1, "Bo")]


def test_keyed_rows_are_read_from_records_decoded_once(spark, scratch):
    """Odd records give the rows that they give when decoded on the spot, and no filter parses them again."""
    values = ['{"id":1,"first_name":"Bo","last_name":null,"email":"b@x.test"}', '{"first_name":"Bo","first_name":"Al"}', "{}", "[1]", '{"id":1', "null", "", None,
              '{"op":"d","before":{"first_name":"Bo"},"after":null}', '{"op":"u","after":{"first_name":"Cy","email":{"a":[1]}}}', '{"op":"u","after":null}']
    keys = ['{"id":1}', '{"id": 2}', '{"id":"x"}', '{"id":1,"b":2}', '{"other":1}', "{}", "1", "", None]
    records = [(i, PERSON_TOPIC, k, v, None, None) for i, (k, v) in enumerate((k, v) for k in keys for v in values)]
    for name, log in {"odd": records + records[:5], "empty": []}.items():
        frame(spark, log).write.parquet(f"{scratch}/{name}/change_log.parquet")
        got = keyed_rows(spark, f"{scratch}/{name}")
        assert Counter(got.collect()) == Counter(R.keyed_rows(R.decode(frame(spark, log)), PERSON).collect())
        assert (got.count() > 0) == bool(log)
        assert "from_json" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_a_misfit_value_does_not_hide_an_unknown_field(spark):
    log = frame(spark, [address(1, 1), address(2, 2, zip="021AB", unit="3"), address(3, 3), address(4, 4, unit="5")])
    res = replicate(spark, R.decode(log), DREAM_ADDRESS, "misfit", frozen=True)
    assert res.stopped_at == 2
    assert [r["id"] for r in res.target.collect()] == [1]


def test_inserted_columns_go_by_name(spark, scratch):
    spec = dataclasses.replace(INITIAL_TEST, name=f"initial_test_{uuid.uuid4().hex[:8]}")
    name = T.create_table(spark, spec, f"{scratch}/t")
    src = spark.createDataFrame([(1, "a name", "a text", dt.datetime(2025, 1, 1))],
                                "src_id BIGINT, name_test STRING, desc_test STRING, insert_date TIMESTAMP_NTZ")
    row = T.insert_select(name, src, ["insert_date", "desc_test", "name_test"], spec, ["src_id"]).first()
    assert (row["id"], row["name_test"], row["desc_test"], row["guid_for_test"]) == (1, "a name", "a text", None)


def test_fractions_do_not_fit_whole_numbers(spark):
    rows = spark.createDataFrame([(1, 5.0, "7"), (2, 5.7, "7"), (3, 5.0, "7.5"), (4, 1e300, "x")], "id INT, street_number DOUBLE, zip STRING")
    bad = rows.select("id", T.conform_reasons(DREAM_ADDRESS, ["street_number", "zip"]).alias("reasons")).where(F.size("reasons") > 0)
    assert {r["id"]: r["reasons"] for r in bad.collect()} == {
        2: ["street_number_bad_type"], 3: ["zip_bad_type"], 4: ["street_number_bad_type", "zip_bad_type"]}


def test_redelivered_copies_leave_the_first(spark):
    at = [dt.datetime(2026, 3, d) for d in (1, 2, 3)]
    log = [(5, "t", "k", "v", {"retry": "1"}, at[1]), (5, "t", "k", "v", {"retry": "0"}, at[0]), (5, "t", "k", None, None, at[2]),
           (5, "t", "k", None, {"x": "y"}, at[2]), (5, "u", "k", "v", None, at[2]), (6, "t", None, None, None, at[2])]
    got = dedupe_redeliveries(frame(spark, log)).collect()
    assert Counter((r["topic"], r["pos"], r["key"], r["value"]) for r in got) == Counter(
        [("t", 5, "k", "v"), ("t", 5, "k", None), ("u", 5, "k", "v"), ("t", 6, None, None)])
    first = next(r for r in got if (r["topic"], r["value"]) == ("t", "v"))
    assert (first["headers"], first["arrived_at"].replace(tzinfo=None)) == ({"retry": "0"}, at[0])


def test_redelivered_copies_keep_headers_of_a_first_copy(spark, data_root):
    log = spark.read.parquet(f"{data_root}/odd/change_log.parquet").collect()
    copies = {}
    for r in log:
        copies.setdefault((r["topic"], r["pos"], r["key"], r["value"]), []).append(r)
    got = dedupe_redeliveries(spark.read.parquet(f"{data_root}/odd/change_log.parquet")).collect()
    assert len(got) == len(copies)
    for r in got:
        own = copies[r["topic"], r["pos"], r["key"], r["value"]]
        assert r["arrived_at"] == min(c["arrived_at"] for c in own)
        assert any(c["headers"] == r["headers"] for c in own if c["arrived_at"] == r["arrived_at"])


def test_transforms_in_a_row_equal_a_record_by_record_version(spark, data_root):
    """Routed names, no delete envelopes, and rows that carry their metadata."""
    data_dir = f"{data_root}/sf0.001"
    want = Counter()
    for r in R.decodable(decoded_records(spark, data_dir)).collect():
        if r["envelope"] and r["op"] == "d":
            continue
        row = None if r["tombstone"] else json.loads(r["row"])
        if r["envelope"]:
            row |= {"__op": r["op"], "__table": r["src_table"], "__lsn": r["src_lsn"], "__source_ts_ms": r["source_ts_ms"]}
        want[r["pos"], r["topic"].rsplit(".", 1)[1], r["key_id"], json.dumps(row, sort_keys=True)] += 1
    got = Counter((r["pos"], r["target"], r["key_id"], json.dumps(r["row"] and json.loads(r["row"]), sort_keys=True))
                  for r in transform_chain(spark, data_dir).collect())
    assert got == want and any("__lsn" in k[3] for k in want)


def test_a_tombstone_needs_no_value(spark):
    state = C.apply_changes(C.changes_from_rows(R.decode(frame(spark, [flat(1, 1, "c", "Bo"), tomb(2, 1)])), PERSON), PERSON.keys)
    assert [r["_deleted"] for r in state.collect()] == [True]
