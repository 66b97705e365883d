"""Replica jobs: seeding and syncing every member, status against the log, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import changes as C
from rowtide.operators import replicas as RP
from rowtide.plans.replication import change_log, topic_records
from rowtide.session import load, work_dir
from rowtide.specs import PERSON

PERSON_COLUMNS = ["first_name", "last_name", "email"]


def member_ids(spark: SparkSession, data_dir: str) -> list[str]:
    """Replica ids of the availability group (a short list)."""
    return sorted(r[0] for r in load(spark, data_dir, "replica_member").select("replica_id").collect())


def replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed every member replica from the snapshot records, then apply all later person changes.

    The snapshot and the change set are settled once and written to the shared
    folder; each replica's target is then written from them, so every replica
    ends equal without recomputing the log per replica.
    """
    out = work_dir(spark, "replica-sync")
    changes = C.changes_from_rows(topic_records(spark, data_dir, PERSON.topic), PERSON)
    # Snapshot records are the topic's 'r' records; everything else is a later change.
    snapshot_pos = topic_records(spark, data_dir, PERSON.topic).where(F.col("op") == "r").select(
        F.col("pos").alias("_pos")).distinct()
    is_snap = changes.join(snapshot_pos, "_pos", "left_semi")
    C.apply_changes(is_snap, PERSON.keys).write.parquet(f"{out}/seed")
    C.apply_changes(changes, PERSON.keys).write.parquet(f"{out}/changes")
    seed, later = spark.read.parquet(f"{out}/seed"), spark.read.parquet(f"{out}/changes")
    parts = []
    for rid in member_ids(spark, data_dir):
        path = f"{out}/replica_id={rid}"
        seed.write.parquet(f"{path}/seed")
        C.apply_changes(later, PERSON.keys, state=spark.read.parquet(f"{path}/seed")).write.parquet(f"{path}/state")
        parts.append(C.live(spark.read.parquet(f"{path}/state")).select(F.lit(rid).alias("replica_id"), "id", *PERSON_COLUMNS))
    if not parts:
        return spark.createDataFrame([], f"replica_id STRING, id BIGINT, {', '.join(c + ' STRING' for c in PERSON_COLUMNS)}")
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def replica_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: role, newest applied pos, newest logged person pos and pending changes."""
    return RP.replica_status(
        load(spark, data_dir, "replica_member"),
        load(spark, data_dir, "person_replica"),
        change_log(spark, data_dir),
        PERSON.topic,
    )


def replica_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, extra and differing person ids of each replica against the source."""
    return RP.reconcile(load(spark, data_dir, "person_src"), load(spark, data_dir, "person_replica"), ["id"], PERSON_COLUMNS)


def replica_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member replica (and any replica holding rows): row counts and checksum agreement with the source."""
    return RP.checksums(load(spark, data_dir, "person_src"), load(spark, data_dir, "person_replica"),
                        member_ids(spark, data_dir), ["id"], PERSON_COLUMNS)


def catch_up_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing replicas brought up to date, each row from the position it already holds.

    Every replica is written to its own folder, with delete markers and positions.
    """
    out = work_dir(spark, "catch-up")
    changes = C.apply_changes(C.changes_from_rows(topic_records(spark, data_dir, PERSON.topic), PERSON), PERSON.keys)
    changes.write.parquet(f"{out}/changes")
    state = RP.catch_up(load(spark, data_dir, "person_replica"), spark.read.parquet(f"{out}/changes"), member_ids(spark, data_dir), PERSON.keys)
    state.write.partitionBy("replica_id").parquet(f"{out}/replicas")
    written = spark.read.schema(state.schema).parquet(f"{out}/replicas")
    return written.where(~F.col("_deleted")).select("replica_id", "id", *PERSON_COLUMNS, "_pos")


def failover_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person changes that would be lost if a secondary took over from its primary now, with the values to save."""
    return RP.failover_loss(load(spark, data_dir, "replica_member"), load(spark, data_dir, "person_replica"), PERSON.keys, PERSON_COLUMNS)
