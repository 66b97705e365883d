"""Broker records with composite keys: order, repeats, restarts and misfits. All records are made up for the tests."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from rowtide.operators import broker as B
from rowtide.plans import broker
from rowtide.specs import BROKER_SCHEMA, PERSON_ADDRESS

T0 = dt.datetime(2026, 3, 1)


def record(partition, offset, key, value, topic=PERSON_ADDRESS.topic):
    def text(x):
        return x if x is None or isinstance(x, bytes) else json.dumps(x).encode()

    # Timestamps run against the offsets.
    return (topic, partition, offset, text(key), text(value), T0 - dt.timedelta(seconds=offset), 0, None)


def use(person, address, **fields):
    return {"person_id": person, "address_id": address, **fields}


RECORDS = [
    record(0, 10, use(1, 1), {"kind": "Home ", "floor": 1}),
    record(0, 14, use(1, 1), {"kind": None, "floor": 2}),
    record(0, 12, use(1, 1), None),
    record(0, 15, use(1, 2), {"kind": "work"}),
    record(0, 18, use(1, 2), None),
    record(1, 3, use(2, 1), {"kind": "café", "floor": 0}),
    record(1, 3, use(2, 1), {"kind": "café", "floor": 0}),
    record(2, 99, use(2, 1), {"kind": "other topic"}, topic="app.public.dream_address"),
]
BROKEN = {
    (1, 20): (None, {}, "no_key"),
    (1, 21): (b"{", {}, "bad_key"),
    (1, 22): ({"person_id": 2}, {}, "no_integer_key"),
    (1, 23): (use("2", 1), {}, "no_integer_key"),
    (1, 24): (use(2, 1), b"", "bad_value"),
    (1, 25): (use(2, 1), b'{"kind":"cut', "bad_value"),
    (1, 26): (use(2, 1), b'{"kind":"\xff"}', "bad_value"),
    (1, 27): (use(2, 1), {"floor": "top"}, "bad_field"),
}
TABLE = [(1, 1, None, 2), (2, 1, "café", 0)]


def test_pending_counts_gaps_repeats_and_empty_partitions(spark):
    committed = spark.createDataFrame(
        [("g", 0, 14), ("g", 1, None), ("g", 7, 5), ("h", 0, 19), ("h", 0, 11)],
        "group_id STRING, partition INT, committed_offset BIGINT").withColumn("topic", F.lit(PERSON_ADDRESS.topic))
    got = B.consumer_pending(committed, spark.createDataFrame(RECORDS + RECORDS[:3], BROKER_SCHEMA)).collect()
    ends = {(r["group_id"], r["partition"], r["committed_offset"]): (r["end_offset"], r["pending"]) for r in got}
    assert ends == {("g", 0, 14): (19, 3), ("g", 1, None): (4, 1), ("g", 7, 5): (None, 0), ("h", 0, 19): (19, 0), ("h", 0, 11): (19, 4)}
    oldest = {r["committed_offset"]: r["oldest_pending"] for r in got if r["partition"] == 0}
    assert oldest[19] is None and oldest[11].replace(tzinfo=None) == T0 - dt.timedelta(seconds=18)


def test_loaded_and_quarantined_addresses_are_all_live_ones(spark, data_root, monkeypatch, scratch):
    monkeypatch.setattr(broker, "work_dir", lambda spark, job: f"{scratch}/{job}-run1")
    loaded = broker.load_declared_addresses(spark, f"{data_root}/odd")
    out = f"{scratch}/declared-addresses-run1"
    misfits = spark.read.parquet(f"{out}/quarantine")
    assert loaded.count() + misfits.count() == spark.read.parquet(f"{out}/current").count() and misfits.count() > 0
    assert misfits.where(F.size("reasons") == 0).count() == 0
    assert {len(r["state"]) for r in loaded.select("state").collect()} == {2}
