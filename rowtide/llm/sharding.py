"""Spread rows over shards by a stable key.

Jump consistent hashing turns a key and the number of shards into a shard, without any table of
shards to keep. With one more shard, a row either stays or moves to the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.texts import packed
from rowtide.operators.ordered import placed, running
from rowtide.session import work_dir

#: Multiplier of the pseudo-random sequence that decides after how many more shards a key moves.
STEP = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key.

    A key's sequence names the shard counts at which it would move to the newest shard; the last
    of them that does not exceed ``shards`` decides.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    open_ = np.arange(len(state))
    while len(open_):
        state[open_] = state[open_] * STEP + np.uint64(1)
        draw = (state[open_] >> np.uint64(33)).astype(np.float64) + 1
        moves = ((shard[open_] + 1) * (2.0**31 / draw)).astype(np.int64)
        stays = moves < shards
        open_ = open_[stays]
        shard[open_] = moves[stays]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key of any type. All null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def of(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(np.int64).view(np.uint64), shards))

    return of(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """The ``shard`` of every row, its ``slot`` there, and its ``grown_shard`` with one shard more.

    The row itself comes back as the struct ``row``. Slots count from 0 without gaps, in the order in
    which the rows are read. Rows with equal or null keys share a shard; each has a slot of its own,
    and no task needs to hold them all. An empty table gives an empty table.
    """
    path = work_dir(rows.sparkSession, "shards")
    dealt = packed(rows, shard=shard_of(rows[f"`{key}`"], shards), grown_shard=shard_of(rows[f"`{key}`"], shards + 1))
    counted = running(placed(dealt, path), "shard", F.sum, slot=F.lit(1).cast("bigint"))
    return counted.select("row", "shard", (F.col("slot") - 1).alias("slot"), "grown_shard")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the rows of ``assign_shards`` to one folder for each shard, in the order of their slots."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.select("row", "slot", "shard").write.partitionBy("shard").parquet(path)
