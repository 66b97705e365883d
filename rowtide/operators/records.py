"""Decoding raw change records and the record-level transforms of a CDC pipeline.

A raw record has ``pos, topic, key, value, headers, arrived_at``; ``key`` and
``value`` are JSON text. ``decode`` adds typed fields in one pass:

* ``reason``       why the record cannot be decoded ('no_key', 'bad_key', 'bad_value'), or NULL
* ``key_id``       the integer of a one-field key
* ``tombstone``    the value is NULL (a delete that carries no payload)
* ``envelope``     the value is a change envelope (op, before, after, source)
* ``op``           envelope op, flat ``__op``, or 'd' for a tombstone
* ``before``/``after`` envelope rows as JSON text
* ``row``          the new row state as JSON text: ``after`` of an envelope, the value of a flat record
* ``source``, ``sent_ms`` an envelope's source object and time of sending as JSON text
* ``src_*``        source metadata; ``source_ts_ms`` from ``source.ts_ms`` or ``__source_ts_ms``
* ``row_fields``   field names of the row (after, or before for deletes), without "__" fields

All transforms are column expressions, so a chain of them collapses into one
projection and works the same on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import json as J
from rowtide.specs import TableSpec

HEARTBEAT_PREFIX = "__"
RAW_COLUMNS = ["pos", "topic", "key", "value", "headers", "arrived_at"]


def decode(raw: DataFrame) -> DataFrame:
    """Add the decoded fields listed in the module docstring to every raw record.

    The value is parsed once, into a map of its top-level fields; an envelope's
    short ``source`` and row objects are parsed from that map. Row values stay
    text (``row_map``) until a table types them with casts, so a flat record's
    JSON is never parsed twice.
    """
    df = raw.select(
        *[F.col(c) for c in raw.columns],
        J.key_fields("key").alias("_kk"),
        J.key_numbers("key").alias("_km"),
        J.object_map("value").alias("_vm"),
    )
    vm = F.col("_vm")
    envelope = F.map_contains_key(vm, "op") & (F.map_contains_key(vm, "after") | F.map_contains_key(vm, "before"))
    df = df.withColumn("_env", F.coalesce(envelope, F.lit(False))).withColumn(
        "_src", F.when(F.col("_env"), J.source(vm["source"]))
    )
    env = F.col("_env")
    tomb = F.col("value").isNull()
    op = F.when(tomb, F.lit("d")).when(env, vm["op"]).otherwise(vm["__op"])
    schema_row = F.when(env, F.when(vm["op"] == "d", vm["before"]).otherwise(vm["after"]))
    row_map = F.when(env, J.object_map(schema_row)).otherwise(F.map_filter(vm, lambda k, v: ~k.startswith("__")))
    key_reason = F.when(F.col("key").isNull(), F.lit("no_key")).when(F.col("_kk").isNull(), F.lit("bad_key"))
    value_reason = F.when(~tomb & vm.isNull(), F.lit("bad_value"))
    single = F.size("_kk") == 1
    df = df.withColumn("_rm", row_map)
    return df.select(
        *[F.col(c) for c in raw.columns],
        F.coalesce(key_reason, value_reason).alias("reason"),
        F.when(single, F.element_at(F.map_values("_km"), 1)).alias("key_id"),
        F.when(single, F.col("_kk")[0]).alias("key_field"),
        tomb.alias("tombstone"),
        env.alias("envelope"),
        op.alias("op"),
        F.when(env, vm["before"]).alias("before"),
        F.when(env, vm["after"]).alias("after"),
        F.when(env, vm["after"]).when(~tomb, F.col("value")).alias("row"),
        F.col("_rm").alias("row_map"),
        F.when(env, vm["source"]).alias("source"),
        F.when(env, vm["ts_ms"]).alias("sent_ms"),
        F.col("_src.db").alias("src_db"),
        F.col("_src.schema").alias("src_schema"),
        F.col("_src.table").alias("src_table"),
        F.when(env, F.col("_src.lsn")).otherwise(vm["__lsn"].try_cast("bigint")).alias("src_lsn"),
        F.when(env, F.col("_src.ts_ms")).otherwise(vm["__source_ts_ms"].try_cast("bigint")).alias("source_ts_ms"),
        F.map_keys("_rm").alias("row_fields"),
    )


def is_heartbeat(topic: Column | None = None) -> Column:
    topic = F.col("topic") if topic is None else topic
    return topic.startswith(HEARTBEAT_PREFIX)


def is_delete() -> Column:
    """Whether a decoded record removes its row: a tombstone, or an envelope with op 'd'. Never NULL."""
    return F.col("tombstone") | (F.col("envelope") & F.col("op").eqNullSafe("d"))


def fitting(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Give a ``reason`` to the records that do not fit the table they are sent to.

    'no_integer_key': the key is not the table's key field. 'no_envelope': the topic sends
    envelopes and the value is none. 'bad_field': a value does not fit its column's type. The key
    comes from the record's key, so what the value says about it does not matter.
    """
    foreign_key = ~F.col("key_field").eqNullSafe(spec.keys[0]) | F.col("key_id").isNull()
    misfit = F.lit(False)
    for name in spec.value_columns:
        sent = F.col("row_map")[name]
        misfit = misfit | (sent.isNotNull() & sent.try_cast(spec.column(name).dtype).isNull())
    reason = (
        F.when(foreign_key, F.lit("no_integer_key"))
        .when(F.lit(spec.enveloped) & ~F.col("tombstone") & ~F.col("envelope"), F.lit("no_envelope"))
        .when(~is_delete() & F.coalesce(misfit, F.lit(False)), F.lit("bad_field"))
    )
    return decoded.withColumn("reason", F.coalesce("reason", reason))


def decodable(decoded: DataFrame) -> DataFrame:
    """Records with a valid one-field integer key and a NULL or complete-object value."""
    return decoded.where(F.col("reason").isNull() & F.col("key_id").isNotNull())


def malformed(decoded: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with their reason; a NULL value alone is a tombstone."""
    return decoded.where(F.col("reason").isNotNull()).select("pos", "topic", "reason", "arrived_at")


def read_range(raw: DataFrame, topic: str, start: int | None = None, end: int | None = None) -> DataFrame:
    """One topic's records with ``start <= pos <= end``; either bound may be open."""
    cond = F.col("topic") == topic
    if start is not None:
        cond = cond & (F.col("pos") >= start)
    if end is not None:
        cond = cond & (F.col("pos") <= end)
    return raw.where(cond)


def subscribe(raw: DataFrame, topics: Sequence[str] | None = None, pattern: str | None = None) -> DataFrame:
    """Records whose topic equals a listed name or fully matches ``pattern`` (case-sensitive)."""
    if topics is None and pattern is None:
        raise ValueError("give topics or pattern")
    cond = F.lit(False)
    if topics:
        cond = cond | F.col("topic").isin(list(topics))
    if pattern is not None:
        cond = cond | F.col("topic").rlike(f"^(?:{pattern})$")
    return raw.where(cond)


def routed_name(topic: Column, regex: str, replacement: str) -> Column:
    """The topic rewritten by ``replacement`` when ``regex`` matches it whole; unchanged otherwise."""
    anchored = f"^(?:{regex})$"
    return F.when(topic.rlike(anchored), F.regexp_replace(topic, anchored, replacement)).otherwise(topic)


def route(df: DataFrame, regex: str, replacement: str, column: str = "topic") -> DataFrame:
    return df.withColumn(column, routed_name(F.col(column), regex, replacement))


def with_metadata(row: Column) -> Column:
    """The row's JSON text with the change metadata as further fields: __op, __table, __lsn, __source_ts_ms."""
    metadata = F.struct(
        F.col("op").alias("__op"), F.col("src_table").alias("__table"),
        F.col("src_lsn").alias("__lsn"), F.col("source_ts_ms").alias("__source_ts_ms"),
    )
    opened = F.regexp_replace(row, r"\s*\}\s*\z", "")
    comma = F.when(F.trim(opened) == "{", F.lit("")).otherwise(F.lit(","))
    return F.concat(opened, comma, F.substring(F.to_json(metadata, {"ignoreNullFields": "false"}), 2, 1 << 30))


def unwrap(decoded: DataFrame, drop_tombstones: bool = False, metadata: bool = False) -> DataFrame:
    """Replace envelopes by their new row state.

    Envelopes with op r, c or u become their ``after`` row; op 'd' envelopes drop
    out because their tombstones carry the delete. Flat records pass unchanged, so
    unwrapping twice equals unwrapping once. With ``metadata`` the rows of envelopes
    also carry the change's op, table, log position and time.
    """
    keep = ~(F.col("envelope") & F.col("op").eqNullSafe("d"))
    if drop_tombstones:
        keep = keep & ~F.col("tombstone")
    if metadata:
        decoded = decoded.withColumn("row", F.when(F.col("envelope"), with_metadata(F.col("row"))).otherwise(F.col("row")))
    return decoded.where(keep).withColumn("envelope", F.lit(False))


def add_fields(decoded: DataFrame, row_columns: Sequence[str], schema: str) -> DataFrame:
    """Flatten envelope rows and copy change metadata in as __op, __table, __lsn, __source_ts_ms."""
    parsed = F.from_json(F.col("row"), schema)
    return decoded.select(
        *[parsed[c].alias(c) for c in row_columns],
        F.col("op").alias("__op"),
        F.col("src_table").alias("__table"),
        F.col("src_lsn").alias("__lsn"),
        F.col("source_ts_ms").alias("__source_ts_ms"),
    )


def with_tombstones(decoded: DataFrame) -> DataFrame:
    """Follow every delete envelope with a tombstone at the same pos."""
    copies = F.when(F.col("envelope") & (F.col("op") == "d"), F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    out = decoded.withColumn("_tomb", F.explode(copies))
    is_new = F.col("_tomb")
    return (
        out.withColumn("tombstone", F.col("tombstone") | is_new)
        .withColumn("value", F.when(is_new, F.lit(None)).otherwise(F.col("value")))
        .withColumn("envelope", F.col("envelope") & ~is_new)
        .withColumn("row", F.when(is_new, F.lit(None)).otherwise(F.col("row")))
        .drop("_tomb")
    )


def include_tables(decoded: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Changes of the listed 'schema.table' names; tombstones carry no source and drop out."""
    name = F.concat_ws(".", F.col("src_schema"), F.col("src_table"))
    return decoded.where(F.col("src_schema").isNotNull() & F.col("src_table").isNotNull() & name.isin(list(tables)))


def topic_name(prefix: str, include_database: bool = True) -> Column:
    parts = [F.lit(prefix)] + ([F.col("src_db")] if include_database else []) + [
        F.col("src_schema"),
        F.col("src_table"),
    ]
    return F.concat_ws(".", *parts)


def keyed_rows(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Target rows keyed from the record key, so tombstones keep their identity.

    Row columns come from the row (NULL for deletes); ``_pos`` is the record's pos
    and ``_deleted`` marks tombstones and delete envelopes. Records that do not fit the
    table, such as those without its key, give no row.
    """
    deleted = is_delete()
    key = spec.keys[0]
    return decodable(fitting(decoded, spec)).select(
        F.col("key_id").alias(key),
        *[F.when(~deleted, F.col("row_map")[c].try_cast(spec.column(c).dtype)).alias(c) for c in spec.value_columns],
        F.col("pos").alias("_pos"),
        deleted.alias("_deleted"),
    )


def chain(df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply record transforms in the listed order; they fold into one plan."""
    for step in steps:
        df = df.transform(step)
    return df


def encode(decoded: DataFrame, key_fields: dict[str, str] | None = None) -> DataFrame:
    """Serialize decoded records back to raw key and value JSON text, keeping headers.

    Flat records keep their row text. Envelopes are put together from the texts of their
    rows and source as they were sent, so numbers keep their digits; absent parts are
    written as null. Tombstones stay NULL. The key is rebuilt from ``key_id`` under the
    topic's key field (``id`` when not listed).
    """
    key_fields = key_fields or {}
    field = F.lit("id")
    for topic, name in key_fields.items():
        field = F.when(F.col("topic") == topic, F.lit(name)).otherwise(field)
    parts = [("before", F.col("before")), ("after", F.col("after")), ("source", F.col("source")),
             ("op", F.regexp_extract(F.to_json(F.array("op")), r"(?s)^\[(.*)\]$", 1)), ("ts_ms", F.col("sent_ms"))]
    fields = [F.concat(F.lit(f'"{name}":'), F.coalesce(text, F.lit("null"))) for name, text in parts]
    value = (
        F.when(F.col("tombstone"), F.lit(None).cast("string"))
        .when(F.col("envelope"), F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}")))
        .otherwise(F.col("row"))
    )
    key = F.to_json(F.create_map(field, F.col("key_id")))
    return decoded.select("pos", "topic", key.alias("key"), value.alias("value"), "headers", "arrived_at")
