"""Replica bookkeeping: status against the log, and reconciliation against the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import broadcast_if_small


def replica_status(members: DataFrame, replica_rows: DataFrame, log: DataFrame, topic: str) -> DataFrame:
    """Per member replica: role, newest applied pos, newest logged pos and pending changes.

    ``pending`` counts distinct logged positions above the applied one. The applied
    positions (one per replica) are fetched first, so the log is scanned once with
    one conditional count per replica and no join against it.
    """
    applied = replica_rows.groupBy("replica_id").agg(F.max("_pos").alias("applied_pos"))
    with_applied = members.join(applied, "replica_id", "left")
    marks = [(r["replica_id"], r["applied_pos"]) for r in with_applied.select("replica_id", "applied_pos").collect()]
    positions = log.where(F.col("topic") == topic).select("pos").distinct()
    counts = [F.max("pos").alias("newest_pos")]
    for i, (_, applied_pos) in enumerate(marks):
        cond = F.lit(True) if applied_pos is None else F.col("pos") > F.lit(applied_pos)
        counts.append(F.count_if(cond).alias(f"_p{i}"))
    stats = positions.agg(*counts)
    pending = F.lit(None).cast("bigint")
    for i, (rid, _) in enumerate(marks):
        pending = F.when(F.col("replica_id") == F.lit(rid), F.col(f"_p{i}")).otherwise(pending)
    return _status_rows(with_applied, stats, pending)


def _status_rows(with_applied: DataFrame, stats: DataFrame, pending) -> DataFrame:
    # stats is a single row; attach it through a constant key rather than a cross join.
    one = stats.withColumn("_k", F.lit(1))
    return (
        with_applied.withColumn("_k", F.lit(1))
        .join(F.broadcast(one), "_k", "left")
        .select(
            "replica_id", "group_id", "role_desc", "replica_server_name", "applied_pos", "newest_pos",
            pending.cast("bigint").alias("pending"),
        )
    )


def reconcile(source: DataFrame, replicas: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Missing, extra and differing keys between a source table and each replica.

    ``replicas`` holds ``replica_id``, keys, columns and ``_deleted``; only live rows
    count. The replica list is small, so the source is paired with each replica id
    by exploding a literal array, then one full outer join compares them.
    """
    live = replicas.where(~F.col("_deleted")).select("replica_id", *keys, *[F.col(c).alias(f"r_{c}") for c in columns],
                                                     F.lit(True).alias("_in_r"))
    ids = [r[0] for r in replicas.select("replica_id").distinct().collect()]
    src = source.select(*keys, *[F.col(c).alias(f"s_{c}") for c in columns], F.lit(True).alias("_in_s")).withColumn(
        "replica_id", F.explode(F.array(*[F.lit(i) for i in ids]) if ids else F.array().cast("array<string>"))
    )
    j = src.join(live, ["replica_id", *keys], "full_outer")
    diff = F.array_compact(F.array(*[F.when(~F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in sorted(columns)]))
    status = (
        F.when(F.col("_in_r").isNull(), F.lit("missing"))
        .when(F.col("_in_s").isNull(), F.lit("extra"))
        .when(F.size(diff) > 0, F.lit("different"))
    )
    empty = F.array().cast("array<string>")
    return j.select(
        "replica_id", *keys, status.alias("status"),
        F.when(status == "different", diff).otherwise(empty).alias("differing"),
    ).where(F.col("status").isNotNull())


def _bucket_sums(df: DataFrame, keys: Sequence[str], columns: Sequence[str], buckets: int, by: Sequence[str] = ()) -> DataFrame:
    """Rows and exact sums of 64-bit row hashes per key-hash bucket.

    The NULL mask joins the hash, so NULL in one column and a value in another never
    hash like the swapped row. Decimal sums cannot overflow and do not depend on order.
    """
    cols = [*keys, *columns]
    row_hash = F.xxhash64(F.array(*[F.col(c).isNull() for c in cols]), *cols)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets))
    return df.groupBy(*by, bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("s")
    )


def checksums(source: DataFrame, replicas: DataFrame, replica_ids: Sequence[str], keys: Sequence[str],
              columns: Sequence[str], buckets: int = 64) -> DataFrame:
    """Per replica: live rows and whether they equal the source, found from checksums.

    A cheap check before ``reconcile``. Each side is reduced map-side to ``buckets``
    (count, checksum) pairs, so a replica of any size sends only those rows to the
    comparison. ``differing_buckets`` is the number of key-hash buckets whose rows
    differ. It tells a targeted diff how much of the key space it must read. Replica
    ids come from the caller (members, so one without rows shows as all missing)
    and from the replica rows themselves.
    """
    types = {f.name: f.dataType for f in source.schema.fields}
    live_rows = replicas.where(~F.col("_deleted")).select(
        "replica_id", *[F.col(c).cast(types[c]).alias(c) for c in [*keys, *columns]]
    )
    ids = sorted(set(replica_ids) | {r[0] for r in replicas.select("replica_id").distinct().collect()})
    src = _bucket_sums(source, keys, columns, buckets).withColumn(
        "replica_id", F.explode(F.array(*[F.lit(i) for i in ids]) if ids else F.array().cast("array<string>"))
    )
    rep = _bucket_sums(live_rows, keys, columns, buckets, by=["replica_id"])
    j = src.select("replica_id", "bucket", F.col("n").alias("sn"), F.col("s").alias("ss")).join(
        rep.select("replica_id", "bucket", F.col("n").alias("rn"), F.col("s").alias("rs")), ["replica_id", "bucket"], "full_outer"
    )
    differs = ~F.col("sn").eqNullSafe(F.col("rn")) | ~F.col("ss").eqNullSafe(F.col("rs"))
    return j.groupBy("replica_id").agg(
        F.coalesce(F.sum("sn"), F.lit(0)).cast("bigint").alias("source_rows"),
        F.coalesce(F.sum("rn"), F.lit(0)).cast("bigint").alias("replica_rows"),
        F.count_if(differs).cast("bigint").alias("differing_buckets"),
    ).withColumn("in_sync", F.col("differing_buckets") == 0)


def catch_up(held: DataFrame, changes: DataFrame, members: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The state of every member replica after the changes that are newer than what it holds.

    ``held`` has ``replica_id``, ``keys``, value columns, ``_pos`` and ``_deleted``; ``changes`` the same
    without ``replica_id``, one row per key. Each row decides from its own position: a newer change
    replaces it, an older one or one at the same position does not. Members without rows start empty,
    and replicas that are no members drop out.
    """
    each = F.explode(F.array(*[F.lit(m) for m in members]) if members else F.array().cast("array<string>"))
    columns = ["replica_id", *changes.columns]
    rows = changes.withColumn("replica_id", each).select(*columns, F.lit(0).alias("_held")).unionByName(
        held.where(F.col("replica_id").isin(list(members))).select(*columns, F.lit(1).alias("_held")))
    values = [c for c in changes.columns if c not in keys]
    newest = rows.groupBy("replica_id", *keys).agg(F.max_by(F.struct(*values), F.struct("_pos", "_held")).alias("_s"))
    return newest.select("replica_id", *keys, "_s.*")


def failover_loss(members: DataFrame, held: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """What each secondary would lose if it took over from a primary of its group now.

    One row for each change that the primary has applied and the secondary has not, if it makes a
    difference: ``change`` is 'insert', 'update' or 'delete', and the values are the primary's.
    """
    side = lambda role, name: members.where(F.col("role_desc") == role).select("group_id", F.col("replica_id").alias(name))
    pairs = broadcast_if_small(side("PRIMARY", "primary_id").join(side("SECONDARY", "secondary_id"), "group_id").drop("group_id"))
    first = held.join(pairs, held["replica_id"] == pairs["primary_id"]).select("primary_id", F.col("secondary_id").alias("replica_id"), *keys, "_pos", "_deleted", *columns)
    second = held.select("replica_id", *keys, F.struct("_pos", "_deleted", *columns).alias("_s"))
    missing, gone = F.col("_s").isNull(), F.coalesce(F.col("_s._deleted"), F.lit(True))
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(c).eqNullSafe(F.col("_s")[c])
    change = (
        F.when(~F.col("_deleted") & gone, "insert")
        .when(~F.col("_deleted") & differs, "update")
        .when(F.col("_deleted") & ~gone, "delete")
    )
    behind = first.join(second, ["replica_id", *keys], "left").where(missing | (F.col("_pos") > F.col("_s._pos")))
    return behind.withColumn("change", change).where("change IS NOT NULL").select("primary_id", "replica_id", *keys, "change", "_pos", *columns)
