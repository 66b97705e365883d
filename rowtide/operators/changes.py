"""Applying, netting, capturing and guarding row changes.

Targets keep delete markers: a target row is ``keys, columns, _pos, _deleted``.
``apply_changes`` settles each key by its highest position, so replays,
redeliveries and late records all converge on the same table, and a late old
update can never revive a deleted row.

The settle step is an aggregation, not a window: Spark combines each key's
changes map-side before the shuffle, so a hot key that owns a large share of the
log costs one row per input partition in the exchange instead of one task
holding all of its records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.ordered import placed, running, with_previous
from rowtide.operators.records import decodable, fitting, is_delete
from rowtide.session import per_group, shared_root, work_dir
from rowtide.specs import TableSpec

MARKERS = ("_pos", "_deleted")


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str],
    deletes: bool = True,
    state: DataFrame | None = None,
) -> DataFrame:
    """Settle keyed changes (and an optional earlier state) into one row per key.

    ``changes`` and ``state`` hold ``keys``, value columns, ``_pos`` and ``_deleted``.
    The highest ``_pos`` wins; at equal ``_pos`` a delete wins, which only happens
    for a delete envelope and its tombstone. With ``deletes=False`` deletes are
    ignored, so rows are only inserted or replaced.
    """
    if state is not None:
        changes = state.unionByName(changes)
    if not deletes:
        changes = changes.where(~F.col("_deleted"))
    values = [c for c in changes.columns if c not in keys and c not in MARKERS]
    order = F.struct("_pos", "_deleted")
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct("_pos", "_deleted", *values), order).alias("_s"))
    return latest.select(
        *keys, *[F.col("_s")[c].alias(c) for c in values], F.col("_s._pos").alias("_pos"),
        F.col("_s._deleted").alias("_deleted"),
    )


def live(state: DataFrame) -> DataFrame:
    """The rows a reader sees: live rows without the markers."""
    return state.where(~F.col("_deleted")).drop(*MARKERS)


def with_typed_row(decoded: DataFrame, spec: TableSpec, row_schema: str | None = None) -> DataFrame:
    """Add ``_r``: the new row state typed as the table's struct (NULL for deletes).

    Values come from the decoded ``row_map`` by casts, so the row's JSON is not
    parsed again; ``fitting`` has sorted out values that do not fit their column type. With
    ``row_schema`` the row text is parsed with that schema instead.
    """
    deleted = is_delete()
    if row_schema is not None:
        typed = F.from_json(F.col("row"), row_schema)
    else:
        typed = F.struct(*[F.col("row_map")[c.name].try_cast(c.dtype).alias(c.name) for c in spec.columns])
    return decoded.withColumn("_r", F.when(~deleted, typed))


def changes_from_typed(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Keyed changes from decoded records that carry a parsed ``_r`` row.

    The key comes from the record key so that tombstones keep their identity.
    """
    deleted = is_delete()
    key = spec.keys[0]
    return decodable(typed).select(
        F.col("key_id").cast(spec.column(key).dtype).alias(key),
        *[F.col("_r")[c].alias(c) for c in spec.value_columns],
        F.col("pos").alias("_pos"),
        deleted.alias("_deleted"),
    )


def changes_from_rows(decoded: DataFrame, spec: TableSpec, row_schema: str | None = None) -> DataFrame:
    """Keyed changes of one table from the decoded records that fit it; row columns are NULL for deletes."""
    return changes_from_typed(with_typed_row(fitting(decoded, spec), spec, row_schema), spec)


def unknown_fields(known: Sequence[str]):
    return F.array_sort(F.array_except(F.col("row_fields"), F.array(*[F.lit(k) for k in known])))


def stop_position(decoded: DataFrame, known: Sequence[str]):
    """Lowest pos of a decodable record whose new row carries a field outside ``known``.

    A value that does not fit its column does not hide the unknown field beside it. Returns a
    one-row frame with ``stop_pos`` (NULL when no record violates).
    """
    readable = F.col("key_id").isNotNull() & (F.col("reason").isNull() | (F.col("reason") == "bad_field"))
    bad = decoded.where(
        readable & F.col("row_fields").isNotNull() & ~is_delete() & (F.size(unknown_fields(known)) > 0)
    )
    return bad.agg(F.min("pos").alias("stop_pos"))


def net_changes(envelopes: DataFrame) -> DataFrame:
    """At most one net change per key over the given decodable envelopes.

    'r' counts as 'c'. With first and last by pos: first 'c' and last 'd' cancel
    out; else first 'c' is an insert; else last 'd' is a delete; else an update.
    ``row`` is the last record's after text (NULL for a delete).
    """
    op = F.when(F.col("op") == "r", F.lit("c")).otherwise(F.col("op"))
    recs = envelopes.where(~F.col("tombstone")).select("key_id", "pos", op.alias("op"), "after")
    per_key = recs.groupBy("key_id").agg(
        F.min(F.struct("pos", "op")).alias("first"),
        F.max(F.struct("pos", "op", "after")).alias("last"),
    )
    first_c = F.col("first.op") == "c"
    last_d = F.col("last.op") == "d"
    change = (
        F.when(first_c & last_d, F.lit(None))
        .when(first_c, F.lit("insert"))
        .when(last_d, F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return (
        per_key.select(
            "key_id",
            change.alias("change"),
            F.col("last.pos").alias("last_pos"),
            F.when(~last_d, F.col("last.after")).alias("row"),
        ).where(F.col("change").isNotNull())
    )


def capture(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert, update and delete events between two versions of a keyed table.

    Rows compare exactly, NULL equal to NULL. A row inserted and deleted between
    the two versions leaves no trace, as in any diff.
    """
    cols = [c for c in new.columns if c not in keys]
    o = old.select(*keys, *[F.col(c).alias(f"before_{c}") for c in cols], F.lit(True).alias("_in_old"))
    n = new.select(*keys, *[F.col(c).alias(f"after_{c}") for c in cols], F.lit(True).alias("_in_new"))
    j = o.join(n, list(keys), "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}"))
    op = (
        F.when(F.col("_in_old").isNull(), F.lit("c"))
        .when(F.col("_in_new").isNull(), F.lit("d"))
        .when(~same, F.lit("u"))
    )
    return (
        j.withColumn("op", op)
        .where(F.col("op").isNotNull())
        .select(*keys, "op", *[f"before_{c}" for c in cols], *[f"after_{c}" for c in cols])
    )


def apply_events(old: DataFrame, events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply captured events to the old copy: inserts add, updates replace, deletes remove.

    Each key keeps its event if it has one, else its old row.
    """
    cols = [c for c in old.columns if c not in keys]
    row = F.struct(*cols)
    rows = old.select(*keys, F.lit(0).alias("_event"), F.lit("").alias("op"), row.alias("_row")).unionByName(
        events.select(*keys, F.lit(1).alias("_event"), "op", F.struct(*[F.col(f"after_{c}").alias(c) for c in cols]).alias("_row")))
    last = rows.groupBy(*keys).agg(F.max_by(F.struct("op", "_row"), "_event").alias("_last")).where(F.col("_last.op") != "d")
    return last.select(*keys, "_last._row.*")


def snapshot(df: DataFrame, spec: TableSpec, pos: int = 0) -> DataFrame:
    """Rows that exist before capture starts, as 'r' events at ``pos`` with no before row."""
    key = spec.keys[0]
    return df.select(
        F.col(key).cast("bigint").alias(key), F.lit("r").alias("op"), F.lit(pos).cast("bigint").alias("pos"),
        *[F.col(c) for c in spec.value_columns],
    )


def schema_violations(decoded: DataFrame) -> DataFrame:
    """Records whose row carries fields outside their topic's frozen schema.

    A topic's schema is the row field set of its first decodable non-tombstone
    record by pos; a record whose row is NULL has no fields and never violates.
    The compact (pos, topic, fields) projection is checkpointed so the log is
    decoded once for both the first schemas and the check.
    """
    shared_root(decoded.sparkSession)
    recs = decodable(decoded).where(~F.col("tombstone")).select("pos", "topic", "row_fields").checkpoint(eager=True)
    first = per_group(recs.groupBy("topic").agg(F.min(F.struct("pos", "row_fields")).alias("_f")).select(
        "topic", F.col("_f.row_fields").alias("_schema")
    ))
    unknown = F.array_sort(F.array_except(F.col("row_fields"), F.coalesce("_schema", F.array().cast("array<string>"))))
    return (
        recs.where(F.col("row_fields").isNotNull())
        .join(first, "topic")
        .select("pos", "topic", unknown.alias("unknown"))
        .where(F.size("unknown") > 0)
    )


def schema_history(decoded: DataFrame) -> DataFrame:
    """Successive column sets of each topic, with position ranges and column changes.

    A version is a maximal run of consecutive records (by pos) with one field set. A topic's
    records are compared and its versions numbered across tasks, so no task holds a whole topic,
    however often its columns change.
    """
    recs = (
        decodable(decoded)
        .where(~F.col("tombstone") & F.col("row_fields").isNotNull())
        .select("topic", "pos", F.array_sort("row_fields").alias("fields"))
    )
    told = with_previous(placed(recs, work_dir(decoded.sparkSession, "schema-history"), ["topic", "pos"]), "topic", ["fields"])
    starts = ~F.col("fields").eqNullSafe(F.col("previous.fields"))
    versions = (
        running(told, "topic", F.sum, version=starts.cast("int"))
        .groupBy("topic", "version")
        .agg(F.min("pos").alias("first_pos"), F.max("pos").alias("last_pos"), F.first("fields").alias("columns"),
             F.max(F.when(starts, F.col("previous.fields"))).alias("earlier"))
    )
    empty = F.array().cast("array<string>")
    return versions.select(
        "topic",
        F.col("version").cast("int").alias("version"),
        "columns",
        "first_pos",
        "last_pos",
        F.coalesce(F.array_sort(F.array_except("columns", "earlier")), empty).alias("added"),
        F.coalesce(F.array_sort(F.array_except("earlier", "columns")), empty).alias("dropped"),
    )
