"""Row changes and constraint checks on tables without row-level DML.

Parquet tables reject UPDATE, DELETE and primary keys, so each operation is a
DataFrame job that returns the new table, and constraints are checked here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rowtide.functions.text import is_guid
from rowtide.operators.ordered import placed, running
from rowtide.session import shared_root, work_dir
from rowtide.specs import TableSpec


def update(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on matching rows; every assignment reads the old row. A NULL predicate changes nothing."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c) for c in df.columns]
    )


def delete(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove matching rows; a row whose predicate is NULL stays."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add rows whose key is not yet in the target; existing rows stay untouched."""
    new = rows.select(*target.columns).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new)


def create_table(spark: SparkSession, spec: TableSpec, path: str, database: str | None = None) -> str:
    """Create a typed Parquet table in the catalog if it does not exist; an existing table is left alone.

    Spark checks the declared text lengths on insert. Parquet tables cannot enforce keys;
    ``key_violations`` checks those.
    """
    name = spec.name if database is None else f"{database}.{spec.name}"
    if database is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def declared(c) -> str:
        if c.char_length:
            return f"CHAR({c.char_length})"
        return f"VARCHAR({c.max_length})" if c.max_length else c.dtype.simpleString()

    cols = ", ".join(f"{c.name} {declared(c)}" for c in spec.columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{path}'")
    return name


def insert_select(target: str, source: DataFrame, columns: Sequence[str], spec: TableSpec, order_by: Sequence[str],
                  last_id: int | None = None) -> DataFrame:
    """Append chosen columns of another table; the target's identity numbers the new rows.

    Columns go to the target's columns of the same names; those not chosen become NULL.
    A row that breaks the declared column rules makes the job fail; ``conform`` sorts such rows out.
    """
    spark = source.sparkSession
    rows = assign_identity(source.select(*order_by, *[c for c in columns if c not in order_by]), order_by,
                           column=spec.identity, last_id=last_id, maximum=spec.identity_max)
    reasons = conform_reasons(spec, columns)
    broken = F.raise_error(F.concat(F.lit("row breaks the rules of its table: "), F.array_join(reasons, ", ")))
    checked = F.when(F.size(reasons) > 0, broken).otherwise(F.col(spec.identity))
    new = cast_to_spec(rows.select(checked.alias(spec.identity), *columns), spec)
    existing = spark.table(target)
    new.select(*[F.col(c) if c in new.columns else F.lit(None).alias(c) for c in existing.columns]).write.insertInto(target)
    return spark.table(target)


def probe(df: DataFrame) -> DataFrame:
    """The table's columns and no rows; the scan is planned away but the table must exist."""
    return df.where(F.lit(False))


def conform_reasons(spec: TableSpec, columns: Sequence[str] | None = None) -> Column:
    """Sorted distinct reasons a row breaks the declared column rules (empty when it is valid).

    Lengths count characters, blanks included.
    """
    reasons = []
    for c in spec.columns:
        if columns is not None and c.name not in columns:
            continue
        col = F.col(c.name)
        if not c.nullable:
            reasons.append(F.when(col.isNull(), F.lit(f"{c.name}_null")))
        if c.max_length is not None:
            reasons.append(F.when(F.char_length(col) > c.max_length, F.lit(f"{c.name}_too_long")))
        if c.char_length is not None:
            reasons.append(F.when(F.char_length(col) > c.char_length, F.lit(f"{c.name}_too_long")))
        if c.dtype.simpleString() != "string":
            cast = col.try_cast(c.dtype)
            bad_type = F.when(col.isNotNull() & cast.isNull(), F.lit(f"{c.name}_bad_type"))
            if isinstance(c.dtype, IntegralType):
                # A cast to a whole number drops a fraction without a word.
                bad_type = bad_type.when(cast != col, F.lit(f"{c.name}_bad_type"))
            reasons.append(bad_type)
        if c.guid:
            reasons.append(F.when(col.isNotNull() & ~is_guid(col), F.lit("guid_malformed")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*reasons))))


def cast_to_spec(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast columns to their declared types and blank-pad ``char(n)`` columns; other columns pass."""
    out = []
    for c in df.columns:
        try:
            col_spec = spec.column(c)
        except KeyError:
            out.append(F.col(c))
            continue
        value = F.col(c).try_cast(col_spec.dtype)
        if col_spec.char_length is not None:
            value = F.rpad(value, col_spec.char_length, " ")
        out.append(value.alias(c))
    return df.select(*out)


def conform(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split rows into those meeting the declared rules (cast and padded) and those breaking them.

    Rejected rows keep their values as given, with a ``reasons`` array.
    """
    checked = df.withColumn("_reasons", conform_reasons(spec, df.columns))
    valid = cast_to_spec(checked.where(F.size("_reasons") == 0).drop("_reasons"), spec)
    rejected = checked.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return valid, rejected


def key_violations(load: DataFrame, key: str, existing: DataFrame | None = None) -> DataFrame:
    """NULL keys, keys repeated within the load, and keys already in ``existing``."""
    counts = load.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    nulls = counts.where(F.col(key).isNull()).select(key, F.lit("null").alias("problem"), "rows")
    dups = counts.where(F.col(key).isNotNull() & (F.col("rows") > 1)).select(key, F.lit("duplicate").alias("problem"), "rows")
    out = nulls.unionByName(dups)
    if existing is not None:
        hits = counts.where(F.col(key).isNotNull()).join(existing.select(key), key, "left_semi")
        out = out.unionByName(hits.select(key, F.lit("exists").alias("problem"), "rows"))
    return out


def assign_identity(
    df: DataFrame,
    order_by: Sequence[str],
    column: str = "id",
    start: int = 1,
    step: int = 1,
    last_id: int | None = None,
    maximum: int = 2147483647,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows without gaps in ``order_by`` order, after the last id issued.

    Rows are range-partitioned on the order and sorted inside each partition, then
    checkpointed so the sampled boundaries stay fixed. Each row's position in its
    partition plus the partition's offset (from one small count per partition)
    gives a dense number; no task sees more than its own partition. Numbers past
    ``maximum`` make the job fail.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    local = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = {}, 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = running
        running += row["_n"]
    base = (last_id + step) if last_id is not None else start
    offset_col = F.lit(0).cast("bigint")
    if offsets:
        offset_col = F.element_at(F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]), F.col("_pid"))
    number = F.lit(base) + (offset_col + F.col("_idx")) * F.lit(step)
    checked = F.when(number > maximum, F.raise_error(F.lit(f"identity value past {maximum}"))).otherwise(number)
    return local.withColumn(column, checked).drop("_pid", "_idx")


def not_yet_loaded(source: DataFrame, target: DataFrame, columns: Sequence[str], order_by: str) -> DataFrame:
    """Source rows that the target still lacks, counting repeated rows.

    Rows are the same if all ``columns`` are equal, NULL equal to NULL. Of a row found n times in the source
    and m times in the target, the last n - m in the order of ``order_by`` are returned.
    """
    # A group's copies in the target come first and count below zero; a source row is lacking once the sum is above it.
    loaded = target.groupBy(*columns).agg((-F.count(F.lit(1))).alias("_n"))
    both = source.withColumn("_n", F.lit(1).cast("bigint")).unionByName(loaded, allowMissingColumns=True).withColumn("_same", F.xxhash64(*columns))
    ordered = placed(both, work_dir(source.sparkSession, "not-yet-loaded"), ["_same", F.signum("_n"), order_by])
    counted = running(ordered.withColumn("_row", F.struct(*columns)), "_row", F.sum, _sum=F.col("_n"))
    return counted.where((F.col("_n") > 0) & (F.col("_sum") > 0)).select(*source.columns)


def insert_values(
    spark: SparkSession, rows: Sequence[Sequence], columns: Sequence[str], schema: str
) -> DataFrame:
    """Literal rows by column list, with their given order kept in ``_ord``."""
    data = [(i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, f"_ord INT, {schema}").select("_ord", *columns)


def number_after(rows: DataFrame, last_id: int, column: str = "id", maximum: int = 2147483647) -> DataFrame:
    """Number literal rows after ``last_id`` in their given order; fails past ``maximum``."""
    number = F.lit(last_id) + F.col("_ord") + 1
    checked = F.when(number > maximum, F.raise_error(F.lit(f"identity value past {maximum}"))).otherwise(number)
    return rows.select(checked.cast("bigint").alias(column), *[c for c in rows.columns if c != "_ord"])


def copy_table(df: DataFrame, path: str) -> DataFrame:
    """Write a query into a new table; fails without writing if the table exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
