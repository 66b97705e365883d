"""Properties of settling, capture and net changes on random small logs."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowtide.operators import changes as C
from rowtide.operators import records as R
from rowtide.specs import CHANGE_LOG_SCHEMA, DEPT, PERSON

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

# A change: (key, kind) with kind 0 = delete (tombstone), 1..3 = an upsert carrying that value.
changes_st = st.lists(st.tuples(st.integers(1, 6), st.integers(0, 3)), min_size=1, max_size=25)


def person_log(changes):
    rows = []
    for pos, (key, kind) in enumerate(changes, start=1):
        value = None if kind == 0 else json.dumps(
            {"id": key, "first_name": f"n{kind}", "last_name": "x ", "email": f"e{kind}@x.test", "__op": "u"})
        rows.append((pos, PERSON.topic, json.dumps({"id": key}), value, None, T0 + dt.timedelta(seconds=pos)))
    return rows


def brute_force(changes):
    state = {}
    for key, kind in changes:
        state[key] = None if kind == 0 else (f"n{kind}", "x ", f"e{kind}@x.test")
    return sorted((k, *v) for k, v in state.items() if v is not None)


def settle(spark, rows):
    decoded = R.decode(spark.createDataFrame(rows, CHANGE_LOG_SCHEMA))
    live = C.live(C.apply_changes(C.changes_from_rows(decoded, PERSON), PERSON.keys))
    return sorted(tuple(r) for r in live.select("id", "first_name", "last_name", "email").collect())


@SETTINGS
@given(changes=changes_st, seed=st.randoms(use_true_random=False), repeats=st.integers(0, 5))
def test_settling_ignores_order_and_redelivery(spark, changes, seed, repeats):
    rows = person_log(changes)
    noisy = rows + [seed.choice(rows) for _ in range(repeats)]
    seed.shuffle(noisy)
    assert settle(spark, noisy) == brute_force(changes)


@SETTINGS
@given(changes=changes_st, cut=st.integers(0, 25))
def test_settling_in_two_batches_equals_one(spark, changes, cut):
    rows = person_log(changes)
    decoded = R.decode(spark.createDataFrame(rows[:cut], CHANGE_LOG_SCHEMA))
    first = C.apply_changes(C.changes_from_rows(decoded, PERSON), PERSON.keys)
    rest = C.changes_from_rows(R.decode(spark.createDataFrame(rows[cut:], CHANGE_LOG_SCHEMA)), PERSON)
    both = C.live(C.apply_changes(rest, PERSON.keys, state=first))
    got = sorted(tuple(r) for r in both.select("id", "first_name", "last_name", "email").collect())
    assert got == brute_force(changes)


table_st = st.dictionaries(st.integers(1, 8), st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b"])), max_size=8)


@SETTINGS
@given(old=table_st, new=table_st)
def test_capture_then_apply_gives_the_new_version(spark, old, new):
    o = spark.createDataFrame(sorted(old.items()), "id BIGINT, v STRING")
    n = spark.createDataFrame(sorted(new.items()), "id BIGINT, v STRING")
    got = C.apply_events(o, C.capture(o, n, ["id"]), ["id"]).collect()
    assert sorted(tuple(r) for r in got) == sorted(new.items())


def dept_log(changes, start_live):
    """Envelopes from a per-key history; ops follow the key's state, so the log is consistent."""
    live = dict(start_live)
    rows = []
    for pos, (key, kind) in enumerate(changes, start=1):
        after = {"deptno": key, "dname": f"d{kind}", "loc": None}
        if kind == 0:
            if key not in live:
                continue
            env = {"before": live.pop(key), "after": None, "op": "d", "source": {"table": "dept"}}
        else:
            op = "u" if key in live else "c"
            env = {"before": live.get(key), "after": after, "op": op, "source": {"table": "dept"}}
            live[key] = after
        rows.append((pos, DEPT.topic, json.dumps({"deptno": key}), json.dumps(env), None, T0 + dt.timedelta(seconds=pos)))
    return rows, live


@SETTINGS
@given(changes=changes_st)
def test_net_changes_give_the_same_table_as_all_changes(spark, changes):
    rows, final = dept_log(changes, {})
    decoded = R.decode(spark.createDataFrame(rows or [(0, DEPT.topic, '{"deptno":1}', None, None, T0)], CHANGE_LOG_SCHEMA))
    net = C.net_changes(decoded.where("pos > 0")).collect()
    table = {}
    for r in net:
        if r["change"] == "delete":
            table.pop(r["key_id"], None)
        else:
            table[r["key_id"]] = json.loads(r["row"])
    assert table == final


def test_out_of_order_matches_brute_force_with_a_hot_key(spark):
    from rowtide.operators import logstats

    # Made-up log: key "hot" holds most rows, many share an arrival time, one copy is redelivered,
    # and a NULL key and a NULL arrival are mixed in.
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(300):
        rows.append(("t", "hot", i, base + dt.timedelta(seconds=(i * 7919) % 97)))
    rows += [("t", "cold", 1, base + dt.timedelta(seconds=5)), ("t", "cold", 2, base + dt.timedelta(seconds=3)),
             ("t", "hot", 150, base + dt.timedelta(seconds=200)), ("u", "hot", 9, base),
             ("t", None, 500, base), ("t", "hot", 400, None)]
    df = spark.createDataFrame(rows, "topic STRING, key STRING, pos BIGINT, arrived_at TIMESTAMP")
    want = []
    for topic, key, pos, at in rows:
        if key is None or at is None:
            continue
        earlier = [p for t, k, p, a in rows if t == topic and k == key and a is not None and a < at and p > pos]
        if earlier:
            want.append((topic, key, pos, at, max(earlier)))
    for parts in (1, 3, 8):
        got = [tuple(r) for r in logstats.out_of_order(df, partitions=parts).collect()]
        assert sorted(got) == sorted(want), parts
