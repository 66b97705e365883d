"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_SUBDIR = "rowtide"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or target tables place them under this folder so
    that every executor can reach them. The setting is read from the session; a
    cluster must name a shared file system there. Only a local-mode session
    (one JVM, so any folder is shared) that leaves it unset gets a fresh folder
    of its own, recorded in the session so every later job uses the same one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="rowtide-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/{WORK_SUBDIR}/{job}-{uuid.uuid4().hex[:12]}"


def paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a pattern, in any storage that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().toString() for f in fs.globStatus(hpath) or []]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan(spark: SparkSession, source: str) -> DataFrame:
    """All rows and columns of a catalog table (``db.table``) or of a Parquet path."""
    if "/" in source or source.endswith(".parquet"):
        return spark.read.parquet(source)
    return spark.table(source)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check runs a count (cheap on a small or metadata-counted table). Beyond the
    bound the frame is returned as it is and the planner picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Most rows a per-group frame (one row per topic or target) may hold and still be broadcast.
PER_GROUP_ROWS = 100_000


def per_group(df: DataFrame, max_rows: int = PER_GROUP_ROWS) -> DataFrame:
    """Checkpoint a per-group aggregate and broadcast it once its row count is checked.

    Topics and targets are few, and one may own a large share of the log. A
    shuffle join on such a key alone would send each group's rows to a single
    task; broadcasting the small per-group side leaves the large side where it
    is. The checkpoint computes the aggregate once for both the count and the join.
    """
    shared_root(df.sparkSession)
    return broadcast_if_small(df.checkpoint(eager=True), max_rows)


def scalar(df: DataFrame, column: str):
    """The single value of a one-row aggregate, fetched to the driver."""
    row = df.select(column).first()
    return None if row is None else row[0]
