"""Shards by key against a plain version of the hash, and what they promise."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from rowtide.llm.sharding import assign_shards, jump, write_shards


def jump_plainly(key, shards):
    """One key at a time, with whole numbers of any size."""
    last, following = -1, 0
    while following < shards:
        last = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((last + 1) * (2**31 / ((key >> 33) + 1)))
    return last


def test_jump_equals_the_plain_version_and_moves_rows_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**64, 4000, np.uint64)
    keys[:3] = [0, 1, 2**64 - 1]
    before = jump(keys, 1)
    assert not before.any()
    for shards in range(2, 40):
        now = jump(keys, shards)
        assert now.tolist() == [jump_plainly(int(k), shards) for k in keys]
        assert set(now[now != before]) <= {shards - 1}
        before = now
    assert max(Counter(jump(keys, 8)).values()) < 1.2 * len(keys) / 8


def test_slots_have_no_gaps_and_equal_keys_stay_together(spark, documents, scratch):
    rows = [(i, f"t{i}") for i in range(300)] + [(7, "copy")] * 200 + [(None, None)] * 5
    found = assign_shards(documents(*rows).repartition(7), "doc_id", 8)
    got = found.collect()
    assert len(got) == len(rows)
    for shard in range(8):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in got if r["row"]["doc_id"] == 7}) == 1
    assert len({r["shard"] for r in got if r["row"]["doc_id"] is None}) == 1
    assert all(r["grown_shard"] in (r["shard"], 8) for r in got)

    write_shards(found, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert Counter((r["row"]["doc_id"], r["row"]["text"]) for r in back.collect()) == Counter(rows)
    assert back.where(F.col("shard") == got[0]["shard"]).count() == sum(r["shard"] == got[0]["shard"] for r in got)


def test_an_empty_table_has_no_shards(documents):
    assert assign_shards(documents(), "doc_id", 8).count() == 0
