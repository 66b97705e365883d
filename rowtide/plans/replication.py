"""Change-data-capture jobs over a raw change log.

The log holds records of several topics: flat person and address records (the
row plus ``__op``, ``__table``, ``__lsn``, ``__source_ts_ms``) and enveloped
dept and emp records (``before``, ``after``, ``source``, ``op``). A NULL value is a
tombstone; an envelope delete is followed by a tombstone with the same pos.
Records are settled by pos, never by arrival, so redeliveries and late records
cannot change the outcome.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions import json as J
from rowtide.operators import changes as C
from rowtide.operators import history as H
from rowtide.operators import records as R
from rowtide.operators import repair as P
from rowtide.session import load, per_group, scalar, shared_root, table_path, work_dir
from rowtide.sources.changelog import read_changes
from rowtide.specs import DEPT, DREAM_ADDRESS, EMP, PERSON, TableSpec

ALL_TABLES_PATTERN = r"(pgsrc|mssrc)\..*"
LAST_PART_REGEX = r".*\.([^.]+)"


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_changes(spark, table_path(data_dir, "change_log"))


def topic_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Decoded records of one topic; the topic filter reaches the Parquet scan."""
    return R.decode(change_log(spark, data_dir).where(F.col("topic") == topic))


@dataclass
class Replication:
    """Outcome of a replication job: the live target, its folder, and where it stopped, if it did."""

    target: DataFrame
    path: str
    stopped_at: int | None
    quarantine: DataFrame


def quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Malformed records with their reason, plus decodable records without an integer key."""
    reason = F.coalesce(F.col("reason"), F.when(F.col("key_id").isNull(), F.lit("no_integer_key")))
    return decoded.where(reason.isNotNull()).select("pos", "topic", "key", "value", reason.alias("reason"), "arrived_at")


STAGE_COLUMNS = ["pos", "topic", "key", "arrived_at", "reason", "key_id", "tombstone", "envelope", "op", "row_fields"]


def compact_records(decoded: DataFrame, extra=()) -> DataFrame:
    """What quarantine, schema checks and settling need of decoded records.

    The raw value is kept only for records that go to the quarantine.
    """
    bad = F.col("reason").isNotNull() | F.col("key_id").isNull()
    return decoded.select(*STAGE_COLUMNS, F.when(bad, F.col("value")).alias("value"), *extra)


def stage(decoded: DataFrame, path: str, extra=()) -> DataFrame:
    """Write decoded records once and read them back.

    JSON is parsed in this one pass; quarantine, schema checks and settling then
    read the compact staged table. The written table also cuts the lineage, so a lost
    executor costs a re-read of the stage, not a re-decode of the log.
    """
    compact_records(decoded, extra).write.parquet(path)
    return decoded.sparkSession.read.parquet(path)


def replicate(
    spark: SparkSession,
    decoded: DataFrame,
    spec: TableSpec,
    job: str,
    deletes: bool = True,
    frozen: bool = False,
    pos_limit: int | None = None,
) -> Replication:
    """Apply one table's decoded records to a keyed target with delete markers.

    Writes the quarantine, the target (with ``_pos`` and ``_deleted``) and a report;
    with a frozen schema the report names the first record carrying an unknown
    field, and the target holds the state from all records below that pos.
    """
    out = work_dir(spark, job)
    if pos_limit is not None:
        decoded = decoded.where(F.col("pos") <= pos_limit)
    staged = stage(C.with_typed_row(R.fitting(decoded, spec), spec), f"{out}/staged", extra=["_r"])
    quarantine_rows(staged).write.parquet(f"{out}/quarantine")
    recs = staged
    stopped_at = None
    if frozen:
        stopped_at = scalar(C.stop_position(staged, spec.column_names), "stop_pos")
        if stopped_at is not None:
            recs = recs.where(F.col("pos") < stopped_at)
    spark.createDataFrame([(spec.name, stopped_at)], "target STRING, stopped_at BIGINT").write.parquet(f"{out}/report")
    state = C.apply_changes(C.changes_from_typed(recs, spec), spec.keys, deletes=deletes)
    state.write.parquet(f"{out}/target")
    written = spark.read.parquet(f"{out}/target")
    target = C.live(written) if deletes else written.drop(*C.MARKERS)
    return Replication(target, out, stopped_at, spark.read.parquet(f"{out}/quarantine"))


def replicate_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person topic applied as upserts and deletes: one row per live id, values exactly as sent."""
    res = replicate(spark, topic_records(spark, data_dir, PERSON.topic), PERSON, "person")
    return res.target.select("id", "first_name", "last_name", "email")


def replicate_person_upsert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person replication with deletes off: every id that ever had a value keeps its latest one."""
    res = replicate(spark, topic_records(spark, data_dir, PERSON.topic), PERSON, "person-upsert", deletes=False)
    return res.target.select("id", "first_name", "last_name", "email")


def replicate_dept_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dept envelopes upserted with deletes off into a frozen (deptno, dname, loc) table."""
    res = replicate(spark, topic_records(spark, data_dir, DEPT.topic), DEPT, "dept-upsert", deletes=False, frozen=True)
    return res.target.select("deptno", "dname", "loc")


def replicate_emp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emp envelopes applied with deletes: op 'd' and tombstones delete."""
    res = replicate(spark, topic_records(spark, data_dir, EMP.topic), EMP, "emp")
    return res.target.select("empno", "ename", "deptno", "sal")


def replicate_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address replication into a frozen target; stops at the first record with a new column."""
    res = replicate(
        spark, topic_records(spark, data_dir, DREAM_ADDRESS.topic), DREAM_ADDRESS, "address", frozen=True
    )
    return res.target.select(*DREAM_ADDRESS.column_names)


def lower_median_pos(spark: SparkSession, data_dir: str, topic: str) -> int | None:
    from rowtide.operators.relational import kth_smallest

    positions = change_log(spark, data_dir).where(F.col("topic") == topic).select("pos").distinct()
    n = positions.count()
    return None if n == 0 else kth_smallest(positions, "pos", (n - 1) // 2)


def person_as_of_position(spark: SparkSession, data_dir: str, pos_limit: int | None = None) -> DataFrame:
    """The person table as it stood at ``pos_limit`` (default: the lower median of the topic's positions)."""
    if pos_limit is None:
        pos_limit = lower_median_pos(spark, data_dir, PERSON.topic)
    res = replicate(spark, topic_records(spark, data_dir, PERSON.topic), PERSON, "person-as-of", pos_limit=pos_limit)
    return res.target.select("id", "first_name", "last_name", "email")


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each person with the positions between which it held, written as a table."""
    out = work_dir(spark, "person-history")
    changes = C.changes_from_rows(topic_records(spark, data_dir, PERSON.topic), PERSON)
    H.row_history(changes, "id").write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


def lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places where the log of departments and employees lacks a change."""
    dept, emp = (H.change_chain(topic_records(spark, data_dir, spec.topic), spec) for spec in (DEPT, EMP))
    return H.lost_changes(dept.unionByName(emp))


def current_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Live rows of a table from its topic, deletes applied and unknown fields ignored."""
    decoded = topic_records(spark, data_dir, spec.topic)
    return C.live(C.apply_changes(C.changes_from_rows(decoded, spec), spec.keys))


def emp_with_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees joined to their current departments; employees without a live dept drop out."""
    emp = current_table(spark, data_dir, EMP)
    dept = current_table(spark, data_dir, DEPT)
    return emp.join(dept, "deptno").select("empno", "ename", "sal", "deptno", "dname", "loc")


def address_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live addresses per street type, compared case-insensitively and ignoring trailing blanks."""
    from rowtide.operators.relational import collated_groups

    return collated_groups(current_table(spark, data_dir, DREAM_ADDRESS), "street_type", "street_type", "addresses")


# --- many tables from one subscription ---------------------------------------------------------


def routed_changes(raw: DataFrame, pattern: str = ALL_TABLES_PATTERN, regex: str = LAST_PART_REGEX,
                   replacement: str = "$1", keep_invalid: bool = False, with_row: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Subscribe by pattern, route topics to target names and unwrap to keyed change rows.

    Each row: ``target, id, _pos, _deleted, fields`` (row columns except the key as
    text, JSON null as NULL) and ``row_fields`` for the schema check. With
    ``keep_invalid`` undecodable records stay, with their quarantine columns; ``with_row``
    adds the row's JSON text and the name of the key field, and ``keep`` names columns of ``raw`` that stay.
    """
    decoded = R.route(R.decode(R.subscribe(raw, pattern=pattern)), regex, replacement)
    recs = decoded if keep_invalid else R.decodable(decoded)
    deleted = R.is_delete()
    fields = F.map_filter(F.col("row_map"), lambda k, v: k != F.col("key_field"))
    extra = []
    if keep_invalid:
        bad = F.col("reason").isNotNull() | F.col("key_id").isNull()
        extra = ["pos", "topic", "key", "arrived_at", "reason", "key_id", F.when(bad, F.col("value")).alias("value")]
    if with_row:
        extra = [*extra, F.when(~deleted, F.col("row")).alias("row"), "key_field"]
    extra = [*extra, *keep]
    return recs.select(
        F.col("topic").alias("target"),
        F.col("key_id").alias("id"),
        F.col("pos").alias("_pos"),
        deleted.alias("_deleted"),
        F.when(~deleted, fields).alias("fields"),
        F.when(~deleted, F.col("row_fields")).alias("row_fields"),
        *extra,
    )


def column_sets(changes: DataFrame) -> DataFrame:
    """Per target and ``row_fields`` (NULL for deletes), the lowest ``_pos`` and the number of ``changes``.

    Where a target stops depends only on these few rows. They are checkpointed, so the changes
    are read once for them.
    """
    shared_root(changes.sparkSession)
    sets = changes.groupBy("target", "row_fields").agg(F.min("_pos").alias("_pos"), F.count(F.lit(1)).alias("changes"))
    return sets.checkpoint(eager=True)


def violations(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Per target, the lowest position of a row with a field outside the target's ``columns``."""
    bad = rows.join(known, "target").where(F.size(F.array_except("row_fields", "columns")) > 0)
    return bad.groupBy("target").agg(F.min("_pos").alias("stopped_at"))


def target_marks(sets: DataFrame) -> DataFrame:
    """Per target of ``column_sets``: ``first_pos`` and ``columns`` of its first row, and where it stops (NULL if it does not).

    The frame holds one row per target and is broadcast after a row-count check, so that no
    task holds a whole table's changes.
    """
    rows = sets.where(F.col("row_fields").isNotNull())
    first = per_group(rows.groupBy("target").agg(F.min(F.struct("_pos", "row_fields")).alias("_f")).select(
        "target", F.col("_f._pos").alias("first_pos"), F.col("_f.row_fields").alias("columns")
    ))
    return per_group(first.join(violations(rows, first.select("target", "columns")), "target", "left"))


def settle_below(changes: DataFrame, marks: DataFrame) -> DataFrame:
    """The settled state, with markers, of all changes below their target's stopping position."""
    kept = changes.join(marks.select("target", "stopped_at"), "target", "left").where(
        F.col("stopped_at").isNull() | (F.col("_pos") < F.col("stopped_at"))
    )
    return C.apply_changes(kept.select("target", "id", "_pos", "_deleted", "fields"), ["target", "id"])


def settle_targets(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per target: freeze the columns of its first row, stop at the first row with another field.

    Returns the settled state (with markers) and the stopped targets with the offending pos.
    """
    marks = target_marks(column_sets(changes))
    return settle_below(changes, marks), marks.where(F.col("stopped_at").isNotNull()).select("target", "stopped_at")


def replicate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table topic fed into its own target by one pattern subscription.

    The log is decoded once into a staged table; malformed records go to the
    quarantine, stopped targets are reported, and targets are written as one
    folder per routed name (created when first seen).
    """
    out = work_dir(spark, "all-tables")
    routed_changes(change_log(spark, data_dir), keep_invalid=True).write.parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    quarantine_rows(staged).write.parquet(f"{out}/quarantine")
    valid = staged.where(F.col("reason").isNull() & F.col("key_id").isNotNull())
    state, stops = settle_targets(valid.select("target", "id", "_pos", "_deleted", "fields", "row_fields"))
    stops.write.parquet(f"{out}/stopped")
    state.write.partitionBy("target").parquet(f"{out}/targets")
    # A log without changes leaves a folder without files, which has no schema of its own.
    return C.live(spark.read.schema(state.schema).parquet(f"{out}/targets")).select("target", "id", "fields")


def auto_create_targets(spark: SparkSession, data_dir: str, suffix: str | None = None) -> DataFrame:
    """Create each missing target from the fields of its first row, then load it.

    The log is decoded once. Each column's type is the narrowest that holds all of its values.
    A target is a catalog table named after its topic and ``suffix`` (by default one of this
    run's own) over its own folder. A target that exists is left as it is. Returns one row per
    target: name, columns, whether it was created now, and rows loaded.
    """
    out = work_dir(spark, "auto-create")
    suffix = suffix or out.rsplit("-", 1)[-1]
    routed_changes(change_log(spark, data_dir), with_row=True).write.parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    settle_targets(staged.drop("row", "key_field"))[0].write.parquet(f"{out}/state")
    state = C.live(spark.read.parquet(f"{out}/state"))
    found = (
        staged.where(F.col("row").isNotNull())
        .groupBy("target")
        .agg(
            F.min(F.struct("_pos", "row_fields", "key_field")).alias("first"),
            F.schema_of_variant_agg(F.try_parse_json("row")).alias("types"),
        )
        .collect()
    )
    summaries = []
    for r in sorted(found, key=lambda x: x["target"]):
        target, key_field, name = r["target"], r["first"]["key_field"], f"{r['target']}_{suffix}"
        merged = {f.name: f.dataType for f in T.StructType.fromDDL(_struct_type(r["types"])).fields}
        columns = [c for c in r["first"]["row_fields"] if c != key_field]
        created = not spark.catalog.tableExists(name)
        if created:
            typed = state.where(F.col("target") == target).select(
                F.col("id").alias(key_field), *[F.col("fields")[c].cast(_column_type(merged[c])).alias(c) for c in columns]
            )
            typed.write.parquet(f"{out}/{target}")
            spark.catalog.createTable(name, path=f"{out}/{target}", source="parquet")
        summaries.append((target, [key_field, *columns], created))
    meta = spark.createDataFrame(summaries, "target STRING, columns ARRAY<STRING>, created BOOLEAN")
    loaded = state.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    rows = F.when(F.col("created"), F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint")
    return meta.join(loaded, "target", "left").select("target", "columns", "created", rows.alias("rows"))


def _struct_type(variant_type: str) -> str:
    return variant_type.replace("OBJECT<", "STRUCT<")


def _column_type(found: T.DataType) -> T.DataType:
    """Columns that hold only nulls, nested values or values of several kinds are text."""
    return found if isinstance(found, T.NumericType | T.BooleanType) else T.StringType()


# --- record-level views of the log --------------------------------------------------------------


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = change_log(spark, data_dir).where(~R.is_heartbeat())
    return R.decode(raw)


def decode_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable non-heartbeat records with typed fields; malformed ones go to a quarantine."""
    out = work_dir(spark, "decode")
    staged = stage(decoded_records(spark, data_dir), f"{out}/staged", extra=["source_ts_ms", "headers"])
    quarantine_rows(staged).write.parquet(f"{out}/quarantine")
    return decode_columns(R.decodable(staged))


def decode_columns(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "pos", "topic", "key_id", "op", "tombstone",
        F.when(~F.col("tombstone"), F.col("source_ts_ms")).alias("source_ts_ms"), "headers",
    )


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be decoded, heartbeats included, with reason no_key, bad_key or bad_value."""
    return R.malformed(R.decode(change_log(spark, data_dir)))


def read_change_range(spark: SparkSession, data_dir: str, topic: str = PERSON.topic,
                      start: int | None = None, end: int | None = None) -> DataFrame:
    """One topic's records between two positions, inclusive; both bounds optional."""
    return R.read_range(change_log(spark, data_dir), topic, start, end)


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    from rowtide.operators.logstats import dedupe_redeliveries as dedupe

    return dedupe(change_log(spark, data_dir))


def subscribe_topics(spark: SparkSession, data_dir: str, topics=None, pattern: str | None = r"pgsrc\.public\..*") -> DataFrame:
    """Records of the listed topics or of topics the pattern matches whole."""
    return R.subscribe(change_log(spark, data_dir), topics=topics, pattern=pattern if topics is None else None)


def route_topics(spark: SparkSession, data_dir: str, regex: str = r"([^.]+)\.([^.]+)\.([^.]+)",
                 replacement: str = "$3") -> DataFrame:
    """Each topic, its routed target name and its record count."""
    counts = change_log(spark, data_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    return counts.select("topic", R.routed_name(F.col("topic"), regex, replacement).alias("routed"), "records")


def _mssrc(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.decodable(R.decode(R.subscribe(change_log(spark, data_dir), pattern=r"mssrc\..*")))


def unwrap_envelopes(spark: SparkSession, data_dir: str, drop_tombstones: bool = False) -> DataFrame:
    """Envelopes replaced by their after row; delete envelopes drop out, tombstones stay."""
    return R.unwrap(_mssrc(spark, data_dir), drop_tombstones).select("pos", "topic", "key_id", "row")


def unwrap_with_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emp envelopes flattened with their change metadata as __ columns."""
    recs = R.decodable(topic_records(spark, data_dir, EMP.topic)).where(
        F.col("envelope") & ~F.col("tombstone") & F.col("op").isin("r", "c", "u")
    )
    return R.add_fields(recs, EMP.column_names, EMP.struct().simpleString())


def emit_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope, plus a tombstone after each delete envelope."""
    recs = _mssrc(spark, data_dir).where(~F.col("tombstone") & F.col("envelope"))
    return R.with_tombstones(recs).select("pos", "topic", "key_id", "op", "tombstone")


def include_tables(spark: SparkSession, data_dir: str, tables=("dbo.dept",)) -> DataFrame:
    """Envelope changes of the listed schema-qualified source tables."""
    recs = R.decodable(decoded_records(spark, data_dir)).where(F.col("envelope") & ~F.col("tombstone"))
    return R.include_tables(recs, tables).select("pos", "topic", "key_id", "op")


def keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records as keyed target rows; keyless records are reported in a quarantine.

    Both read the staged records. A filter on decoded records would move below the decoding, which
    then parses each record again wherever the filter names one of its fields.
    """
    out = work_dir(spark, "keyed-rows")
    decoded = R.fitting(topic_records(spark, data_dir, PERSON.topic), PERSON)
    staged = stage(decoded, f"{out}/staged", extra=["key_field", "row_map"])
    quarantine_rows(staged).write.parquet(f"{out}/rejected")
    return R.keyed_rows(staged, PERSON)


def topic_names(spark: SparkSession, data_dir: str, prefix: str = "mssrc", include_database: bool = True) -> DataFrame:
    """Topic name of each envelope from a prefix and its source database, schema and table."""
    recs = R.decodable(decoded_records(spark, data_dir)).where(F.col("envelope") & ~F.col("tombstone"))
    return recs.select("pos", R.topic_name(prefix, include_database).alias("topic_name"))


def net_changes(spark: SparkSession, data_dir: str, topic: str = DEPT.topic,
                start: int | None = None, end: int | None = None) -> DataFrame:
    """At most one net change per key over a position range of an enveloped topic."""
    recs = R.decodable(topic_records(spark, data_dir, topic))
    if start is None or end is None:
        bounds = recs.agg(
            F.min(F.when(F.col("envelope") & ~F.col("tombstone") & (F.col("op") != "r"), F.col("pos"))).alias("lo"),
            F.max("pos").alias("hi"),
        ).first()
        start = bounds["lo"] if start is None else start
        end = bounds["hi"] if end is None else end
    if start is None or end is None:
        return C.net_changes(recs.where(F.lit(False)))
    envs = recs.where(F.col("envelope") & ~F.col("tombstone") & F.col("pos").between(start, end))
    return C.net_changes(envs)


def capture_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert, update and delete events between the previous and current person tables."""
    old = spark.read.parquet(table_path(data_dir, "person_prev"))
    new = spark.read.parquet(table_path(data_dir, "person_src"))
    cols = ["id", "first_name", "last_name", "email", "updated_at"]
    return C.capture(old.select(*cols), new.select(*cols), ["id"])


def sync_by_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous person copy brought current by applying captured events."""
    old = spark.read.parquet(table_path(data_dir, "person_prev"))
    new = spark.read.parquet(table_path(data_dir, "person_src"))
    cols = ["id", "first_name", "last_name", "email", "updated_at"]
    old, new = old.select(*cols), new.select(*cols)
    return C.apply_events(old, C.capture(old, new, ["id"]), ["id"])


def snapshot_events(spark: SparkSession, data_dir: str, pos: int = 0) -> DataFrame:
    """Rows present before capture starts, as 'r' events at ``pos``."""
    return C.snapshot(spark.read.parquet(table_path(data_dir, "person_src")), PERSON, pos)


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.schema_violations(decoded_records(spark, data_dir))


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.schema_history(decoded_records(spark, data_dir))


def export_changes_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records written as self-describing Avro files and read back."""
    from rowtide.sources.avro import read_avro, write_avro

    path = f"{work_dir(spark, 'avro')}/changes"
    write_avro(decode_columns(R.decodable(decoded_records(spark, data_dir))), path)
    return read_avro(spark, path)


def encode_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable records serialized back to raw key and value JSON text, headers kept."""
    keys = {s.topic: s.keys[0] for s in (PERSON, DREAM_ADDRESS, DEPT, EMP)}
    return R.encode(R.decodable(decoded_records(spark, data_dir)), keys)


def transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-side unwrap with metadata, then sink-side route and a second (idempotent) unwrap.

    Returns each kept record as ``pos, target, key_id, op`` and the flat row text.
    """
    steps = [
        lambda df: R.subscribe(df, pattern=ALL_TABLES_PATTERN),
        R.decode,
        R.decodable,
        lambda df: R.unwrap(df, metadata=True),
        lambda df: R.route(df, LAST_PART_REGEX, "$1"),
        R.unwrap,
    ]
    out = R.chain(change_log(spark, data_dir), steps)
    return out.select("pos", F.col("topic").alias("target"), "key_id", "op", "row")


def erase_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log rewritten so that nothing of a deleted row remains but its delete; malformed records go, too.

    A replay of the written log gives the same tables. Topics outside the pattern pass unchanged.
    """
    out, log = work_dir(spark, "erased"), change_log(spark, data_dir)
    decoded = R.decode(R.subscribe(log, pattern=ALL_TABLES_PATTERN))
    valid = decoded.where(P.usable(decoded, [PERSON, DREAM_ADDRESS, DEPT, EMP], "mssrc."))
    valid.select(*R.RAW_COLUMNS, "key_id", "tombstone", "envelope", "op").write.parquet(f"{out}/staged")
    staged = spark.read.parquet(f"{out}/staged")
    P.newest_deletes(staged).write.parquet(f"{out}/deletes")
    others = log.where(~F.col("topic").rlike(f"^(?:{ALL_TABLES_PATTERN})$")).select(*R.RAW_COLUMNS)
    P.erase_deleted(staged, spark.read.parquet(f"{out}/deletes")).unionByName(others).write.parquet(f"{out}/log")
    return read_changes(spark, f"{out}/log")


def refetch_unreadable_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose newest change cannot be read, with their values from the source table.

    The repairs are applied to the written person target at the positions of the unreadable
    changes, so later changes still win.
    """
    out = work_dir(spark, "refetched")
    decoded = C.with_typed_row(R.fitting(topic_records(spark, data_dir, PERSON.topic), PERSON), PERSON)
    staged = stage(decoded, f"{out}/staged", extra=["_r", "key_field"])
    repairs = P.refetched(P.unreadable_rows(staged, PERSON), load(spark, data_dir, "person_src"), PERSON)
    repairs.write.parquet(f"{out}/repairs")
    repairs = spark.read.parquet(f"{out}/repairs")
    state = C.apply_changes(C.changes_from_typed(staged, PERSON), PERSON.keys)
    settled = repairs.withColumnsRenamed({"pos": "_pos", "deleted": "_deleted"})
    C.apply_changes(settled, PERSON.keys, state=state).write.parquet(f"{out}/target")
    return repairs


def with_all_columns(state: DataFrame, columns: DataFrame) -> DataFrame:
    """Each row's ``fields`` with every column of its target (``target``, ``columns``); NULL where the row has none."""
    filled = F.map_from_arrays("columns", F.transform("columns", lambda c: F.col("fields")[c]))
    return state.join(columns, "target").withColumn("fields", F.when(~F.col("_deleted"), filled)).drop("columns")


def evolve_stopped_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets that had stopped at an unknown field, completed: they get the columns they lack and all further records.

    The targets are written as they stood when they stopped. Each then goes on from there with the
    records from its stopping position on, and all of its rows get all of its columns.
    """
    out = work_dir(spark, "evolved")
    routed_changes(change_log(spark, data_dir)).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    marks = target_marks(column_sets(changes))
    stops = per_group(marks.where(F.col("stopped_at").isNotNull()).select("target", "stopped_at"))
    stopped = changes.join(stops, "target")
    settle_below(changes.join(stops, "target", "left_semi"), marks).write.parquet(f"{out}/stopped")
    before = spark.read.parquet(f"{out}/stopped")
    later = stopped.where(F.col("_pos") >= F.col("stopped_at")).select(*before.columns)
    names = stopped.select("target", F.explode(F.map_keys("fields")).alias("column")).distinct()
    columns = per_group(names.groupBy("target").agg(F.array_sort(F.collect_list("column")).alias("columns")))
    state = with_all_columns(C.apply_changes(later, ["target", "id"], state=before), columns)
    state.write.partitionBy("target").parquet(f"{out}/targets")
    return C.live(spark.read.schema(state.schema).parquet(f"{out}/targets")).select("target", "id", "fields")
