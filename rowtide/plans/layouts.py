"""Layouts of the Q&A tables and reports on their size, freshness and scan cost."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import layout as Lo
from rowtide.session import broadcast_if_small, load, table_path, work_dir

CLUSTER_KEYS = ("Score", "CreationDate")
COVER_KEYS = ("Score", "UserId")
COVER_INCLUDE = ("Text", "CreationDate")
DEFAULT_BUCKETS = 64


def _partitions(spark: SparkSession, rows_per_file: int, df: DataFrame) -> int:
    """Files for a rewrite: enough that each holds about ``rows_per_file`` rows, at least one per core."""
    n = df.count()
    return max(spark.sparkContext.defaultParallelism, -(-n // rows_per_file))


def build_clustered(spark: SparkSession, data_dir: str, root: str, rows_per_file: int = 1_000_000) -> str:
    comments = load(spark, data_dir, "qa_comments")
    path = Lo.cluster(comments, CLUSTER_KEYS, f"{root}/qa_comments_by_score", _partitions(spark, rows_per_file, comments))
    Lo.record(spark, data_dir, Lo.Layout("qa_comments", "clustered_score", "clustered", path))
    return path


def build_covering(spark: SparkSession, data_dir: str, root: str, name: str | None = None, replace: bool = False,
                   rows_per_file: int = 1_000_000) -> tuple[str, str]:
    comments = load(spark, data_dir, "qa_comments")
    name = name or f"qa_comments_cover_{uuid.uuid4().hex[:8]}"
    path = Lo.cover(spark, comments, COVER_KEYS, COVER_INCLUDE, name, root, replace=replace,
                    partitions=_partitions(spark, rows_per_file, comments), spread=("CreationDate",))
    Lo.record(spark, data_dir, Lo.Layout("qa_comments", "covering_score_user", "covering", path))
    return name, path


def build_bucketed(spark: SparkSession, data_dir: str, root: str, buckets: int = DEFAULT_BUCKETS) -> tuple[str, str]:
    tag = uuid.uuid4().hex[:8]
    votes, comments = f"qa_votes_by_post_{tag}", f"qa_comments_by_post_{tag}"
    for table, name in (("qa_votes", votes), ("qa_comments", comments)):
        path = Lo.bucket(load(spark, data_dir, table), "PostId", buckets, name, f"{root}/{name}")
        Lo.record(spark, data_dir, Lo.Layout(table, "bucketed_post", "bucketed", path))
    return votes, comments


def cluster_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments rewritten in (Score, CreationDate) order so score ranges skip files."""
    path = build_clustered(spark, data_dir, work_dir(spark, "cluster"))
    return spark.read.parquet(path)


def covering_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A narrow (Score, UserId) + (Text, CreationDate) copy, built then swapped in for readers."""
    root = work_dir(spark, "cover")
    name, _ = build_covering(spark, data_dir, root)
    build_covering(spark, data_dir, root, name=name, replace=True)
    return spark.table(name).select("Score", "UserId", "Text", "CreationDate")


def bucketed_comment_votes_count(spark: SparkSession, votes_table: str, comments_table: str, data_dir: str) -> DataFrame:
    """comment_votes_count over bucketed copies: the PostId join and counts need no exchange."""
    votes, comments = spark.table(votes_table), spark.table(comments_table)
    users = load(spark, data_dir, "qa_users").select("Id")
    types = broadcast_if_small(load(spark, data_dir, "qa_vote_types").select(F.col("Id").alias("_tid")))
    per_post = (
        votes.select("PostId", "VoteTypeId").join(types, F.col("VoteTypeId") == F.col("_tid"), "left_semi")
        .groupBy("PostId").agg(F.count(F.lit(1)).alias("_v"))
    )
    per_comment = comments.select("PostId", "UserId").join(per_post, "PostId")
    per_user = per_comment.groupBy("UserId").agg(F.sum("_v").alias("_n"))
    return per_user.join(users, F.col("UserId") == F.col("Id"), "left_semi").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("pairs")
    )


def bucketed_votes(spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Votes and comments bucketed by PostId, then the comment-vote pair count over them."""
    votes, comments = build_bucketed(spark, data_dir, work_dir(spark, "bucket"), buckets)
    return bucketed_comment_votes_count(spark, votes, comments, data_dir)


def all_layouts(spark: SparkSession, data_dir: str) -> list[Lo.Layout]:
    """The Q&A tables and their layouts. Those built before are taken as they are; only missing ones are built."""
    known = Lo.recorded(spark, data_dir)
    if ("qa_comments", "clustered_score") not in known:
        build_clustered(spark, data_dir, work_dir(spark, "cluster"))
    if ("qa_comments", "covering_score_user") not in known:
        build_covering(spark, data_dir, work_dir(spark, "cover"))
    if not {("qa_votes", "bucketed_post"), ("qa_comments", "bucketed_post")} <= set(known):
        build_bucketed(spark, data_dir, work_dir(spark, "bucket"))
    tables = [Lo.Layout(t, "base", "base", table_path(data_dir, t)) for t in ("qa_comments", "qa_votes")]
    return tables + list(Lo.recorded(spark, data_dir).values())


def layout_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and megabytes of the Q&A tables and their layouts, largest first."""
    return Lo.sizes(spark, all_layouts(spark, data_dir))


def layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The layouts of the Q&A tables, and whether each still holds what its table does."""
    tables = {"qa_comments": load(spark, data_dir, "qa_comments"), "qa_votes": load(spark, data_dir, "qa_votes")}
    copies = [lay for lay in all_layouts(spark, data_dir) if lay.kind != "base"]
    return Lo.inventory(spark, tables, copies)


def scan_cost(spark: SparkSession, data_dir: str, column: str = "Score", low=11, high=None) -> DataFrame:
    """What a range filter on comments must read under each layout."""
    comments = [lay for lay in all_layouts(spark, data_dir) if lay.table_name == "qa_comments"]
    return Lo.scan_cost(spark, comments, column, low, high)


def row_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lo.with_provenance(load(spark, data_dir, "qa_votes"), "qa_votes", ["Id"])
