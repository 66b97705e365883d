"""Totals and previous rows carried from piece to piece, against a plain loop."""

import random

from pyspark.sql import functions as F

from rowtide.operators.ordered import placed, running, with_previous


def test_totals_and_previous_rows_cross_pieces(spark, scratch):
    rng = random.Random(4)
    # One key holds most rows and therefore spans several pieces; one key is null.
    rows = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i, rng.randrange(1000)) for i in range(900)]
    ordered = spark.createDataFrame(rows, "k INT, i INT, v BIGINT").repartitionByRange(6, "k", "i").sortWithinPartitions("k", "i")
    df = placed(ordered, f"{scratch}/rows")
    assert df.where("k = 1").select("piece").distinct().count() > 1
    got = with_previous(df, "k", ["i", "v"])
    for total, name in ((F.sum, "added"), (F.bit_xor, "mixed"), (F.max, "top")):
        got = running(got, "k", total, **{name: F.col("v")})
    seen = {}
    found = {r["i"]: r for r in got.collect()}
    assert len(found) == len(rows)
    for k, i, v in rows:
        last, added, mixed, top = seen.get(k, (None, 0, 0, 0))
        r = found[i]
        assert (r["previous"] and (r["previous"]["i"], r["previous"]["v"])) == last
        assert (r["added"], r["mixed"], r["top"]) == (added + v, mixed ^ v, max(top, v))
        seen[k] = ((i, v), added + v, mixed ^ v, max(top, v))
