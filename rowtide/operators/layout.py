"""Table layouts that make scans and joins cheaper, and reports about them.

Spark cannot index Parquet tables. The same benefit comes from rewriting the
data: a copy range-partitioned and sorted on a filter column lets Parquet
min/max statistics skip files; a narrow sorted copy of a few columns plays the
part of a covering index; a bucketed copy lets repeated joins on its key skip
the shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.relational import grouped_sum, sort_desc
from rowtide.session import WORK_SUBDIR, paths, shared_root


@dataclass(frozen=True)
class Layout:
    table_name: str
    layout: str
    kind: str  # 'base', 'clustered', 'covering' or 'bucketed'
    path: str


def cluster(df: DataFrame, keys: Sequence[str], path: str, partitions: int = 8) -> str:
    """Write ``df`` range-partitioned and sorted on ``keys``.

    Every key column takes part in the range boundaries, so a dominant first-key
    value is split by the later keys instead of landing in one file or task.
    """
    df.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return path


def cover(
    spark: SparkSession,
    df: DataFrame,
    keys: Sequence[str],
    include: Sequence[str],
    name: str,
    root: str,
    replace: bool = False,
    partitions: int = 8,
    spread: Sequence[str] = (),
) -> str:
    """Build or replace a narrow copy of key and included columns, sorted by the keys.

    Each build goes to a new folder under ``root``; readers use the catalog table
    ``name``, which is switched to the new folder only after the write finished,
    so they see the old or the new copy and never a mix. ``spread`` adds columns
    to the range boundaries to split hot key values.
    """
    exists = spark.catalog.tableExists(name)
    if exists and not replace:
        raise ValueError(f"layout {name} exists; pass replace=True")
    path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex[:12]}"
    cols = [*keys, *[c for c in include if c not in keys]]
    (
        df.select(*cols)
        .repartitionByRange(partitions, *keys, *spread)
        .sortWithinPartitions(*keys)
        .write.parquet(path)
    )
    if exists:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
    return path


def bucket(df: DataFrame, key: str, buckets: int, name: str, path: str) -> str:
    """Save ``df`` as a table bucketed and sorted by ``key``; tables with equal bucket counts join without a shuffle.

    Rows are first hash-partitioned on ``key`` into ``buckets`` partitions, the same
    hash the bucketing uses, so each bucket is one file written by one task rather
    than one file per task and bucket. Choose ``buckets`` so a bucket stays a few
    hundred megabytes at the table's size.
    """
    (
        df.repartition(buckets, key)
        .write.bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .mode("errorifexists")
        .saveAsTable(name)
    )
    return path


RECORDS = "data_dir STRING, table_name STRING, layout STRING, kind STRING, path STRING, built_at TIMESTAMP"


def _records_path(spark: SparkSession) -> str:
    return f"{shared_root(spark)}/{WORK_SUBDIR}/layouts"


def record(spark: SparkSession, data_dir: str, layout: Layout) -> None:
    """Note in the shared folder that a layout of the tables in ``data_dir`` was built."""
    row = spark.createDataFrame([(data_dir.rstrip("/"), layout.table_name, layout.layout, layout.kind, layout.path)], RECORDS.rsplit(",", 1)[0])
    row.withColumn("built_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(_records_path(spark))


def recorded(spark: SparkSession, data_dir: str) -> dict[tuple[str, str], Layout]:
    """The newest layout of each table and name that was noted and still exists."""
    if not paths(spark, _records_path(spark)):
        return {}
    rows = spark.read.schema(RECORDS).parquet(_records_path(spark)).where(F.col("data_dir") == data_dir.rstrip("/"))
    found = {}
    for r in rows.orderBy("built_at").collect():
        if paths(spark, r["path"]):
            found[r["table_name"], r["layout"]] = Layout(r["table_name"], r["layout"], r["kind"], r["path"])
    return found


def _files(spark: SparkSession, layout: Layout, columns: Sequence[str] = ()) -> DataFrame:
    df = spark.read.parquet(layout.path)
    return df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"), *columns
    )


def sizes(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Rows, data files and whole megabytes per table and layout, largest first."""
    parts = []
    for lay in layouts:
        per_file = _files(spark, lay).groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("_rows"))
        parts.append(per_file.select(F.lit(lay.table_name).alias("table_name"), F.lit(lay.layout).alias("layout"),
                                     "file_path", "file_size", "_rows"))
    files = parts[0]
    for p in parts[1:]:
        files = files.unionByName(p)
    keys = ["table_name", "layout"]
    counts = files.groupBy(*keys).agg(F.sum("_rows").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("files"))
    mb = grouped_sum(files, keys, "file_size", 1048576, "mb")
    return sort_desc(counts.join(mb, keys), "mb", "rows").select(*keys, "rows", "files", F.col("mb").cast("bigint").alias("mb"))


def fingerprint(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row count and two order-free hash sums over ``columns``: equal bags give equal fingerprints.

    The hashes skip NULLs, so which columns are NULL is hashed, too.
    """
    cols = [F.col(c) for c in sorted(columns)]
    cols += [c.isNull() for c in cols]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    )


def inventory(spark: SparkSession, tables: dict[str, DataFrame], layouts: Sequence[Layout]) -> DataFrame:
    """Each table's layouts with kind and row count, and whether each still matches its table.

    A copy is in sync when it holds, over the columns it shares with its table,
    the same bag of rows. Bags are compared by count and two hash sums, one scan
    of each side and no shuffle.
    """
    parts = []
    for lay in layouts:
        copy = spark.read.parquet(lay.path)
        base = tables[lay.table_name]
        shared = [c for c in copy.columns if c in base.columns]
        a = fingerprint(copy, shared).select(F.col("rows"), F.col("h1").alias("a1"), F.col("h2").alias("a2"), F.lit(1).alias("_k"))
        b = fingerprint(base, shared).select(F.col("rows").alias("brows"), F.col("h1").alias("b1"), F.col("h2").alias("b2"), F.lit(1).alias("_k"))
        same = (F.col("rows") == F.col("brows")) & F.col("a1").eqNullSafe(F.col("b1")) & F.col("a2").eqNullSafe(F.col("b2"))
        parts.append(
            a.join(b, "_k").select(
                F.lit(lay.table_name).alias("table_name"), F.lit(lay.layout).alias("layout"), F.lit(lay.kind).alias("kind"),
                F.col("rows").cast("bigint").alias("rows"), same.alias("in_sync"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_cost(spark: SparkSession, layouts: Sequence[Layout], column: str, low=None, high=None) -> DataFrame:
    """Files and rows a range filter must read under each layout, against the rows that match.

    A file must be read when its value range can overlap ``[low, high]``; a file
    whose range is unknown (no non-NULL values) is counted as read.
    """
    in_range = F.lit(True)
    if low is not None:
        in_range = in_range & (F.col(column) >= low)
    if high is not None:
        in_range = in_range & (F.col(column) <= high)
    parts = []
    for lay in layouts:
        per_file = _files(spark, lay, [column]).groupBy("file_path").agg(
            F.count(F.lit(1)).alias("_rows"), F.min(column).alias("_lo"), F.max(column).alias("_hi"),
            F.count_if(F.coalesce(in_range, F.lit(False))).alias("_match"),
        )
        overlap = F.lit(True)
        if low is not None:
            overlap = overlap & (F.col("_hi") >= low)
        if high is not None:
            overlap = overlap & (F.col("_lo") <= high)
        read = F.col("_lo").isNull() | overlap
        parts.append(
            per_file.agg(
                F.sum("_match").cast("bigint").alias("matching_rows"),
                F.count(F.lit(1)).cast("bigint").alias("total_files"),
                F.sum("_rows").cast("bigint").alias("total_rows"),
                F.count_if(read).cast("bigint").alias("files_to_read"),
                F.coalesce(F.sum(F.when(read, F.col("_rows"))), F.lit(0)).cast("bigint").alias("rows_to_read"),
            ).select(F.lit(lay.layout).alias("layout"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_provenance(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Each row with the table and data file holding it and its 0-based position in that file."""
    return df.select(
        *columns, F.lit(table_name).alias("table_name"),
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"),
    )
