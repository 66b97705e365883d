"""Queries over the Q&A tables: comments, users, votes and vote types.

Scores are heavily skewed (one score holds most comments, another a single
one) and posts and users have hot keys, so joins rely on adaptive skew handling
and counts on map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import relational as Q
from rowtide.operators import tables as T
from rowtide.plans.replication import current_table
from rowtide.session import load, work_dir
from rowtide.specs import DEPT, EMP

BANDS = ((100, 150), (151, 200))


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, name)


def comments_above_score(spark: SparkSession, data_dir: str, score: int = 10) -> DataFrame:
    return Q.comments_above(_t(spark, data_dir, "qa_comments"), score)


def comments_with_score(spark: SparkSession, data_dir: str, score: int = 307) -> DataFrame:
    return Q.comments_with_score(_t(spark, data_dir, "qa_comments"), score)


def filter_equals(spark: SparkSession, data_dir: str, score: int = 0, user_id: int = 1) -> DataFrame:
    return Q.filter_equals(_t(spark, data_dir, "qa_comments"), Score=score, UserId=user_id)


def users_in_band(spark: SparkSession, data_dir: str, low: int = 100, high: int = 200) -> DataFrame:
    return Q.users_in_band(_t(spark, data_dir, "qa_users"), low, high)


def comments_with_authors(spark: SparkSession, data_dir: str, min_score_exclusive: int = 10) -> DataFrame:
    return Q.comments_with_authors(
        _t(spark, data_dir, "qa_comments"), _t(spark, data_dir, "qa_users"), F.col("Score") > min_score_exclusive
    )


def _four(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [_t(spark, data_dir, n) for n in ("qa_comments", "qa_users", "qa_votes", "qa_vote_types")]


def comment_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.comment_votes(*_four(spark, data_dir))


def comment_votes_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.comment_votes_count(*_four(spark, data_dir))


def self_voted_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.self_voted_comments(_t(spark, data_dir, "qa_comments"), _t(spark, data_dir, "qa_votes"))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.distribution(_t(spark, data_dir, "qa_comments"), "Score", "comments")


def score_skew_profile(spark: SparkSession, data_dir: str, rare: float = 0.001, dominant: float = 0.5) -> DataFrame:
    return Q.skew_profile(_t(spark, data_dir, "qa_comments"), "Score", rare, dominant, "comments")


def top_comments(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    order = [F.col("Score").desc(), F.col("CreationDate").desc(), F.col("Id").asc()]
    return Q.top(_t(spark, data_dir, "qa_comments").select("Id", "Score", "Text", "CreationDate"), n, order)


def sample_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return Q.top(_t(spark, data_dir, "qa_comments"), n)


def names_in_bands_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.names_in_bands(_t(spark, data_dir, "qa_users"), BANDS, distinct=True)


def names_in_bands_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.names_in_bands(_t(spark, data_dir, "qa_users"), BANDS, distinct=False)


def result_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests the claim that the distinct and the keep-all band unions agree."""
    return Q.result_diff(names_in_bands_distinct(spark, data_dir), names_in_bands_all(spark, data_dir))


def vote_type_names(spark: SparkSession, data_dir: str) -> DataFrame:
    votes = _t(spark, data_dir, "qa_votes").select("Id", "PostId", "VoteTypeId")
    return Q.with_name(votes, "VoteTypeId", _t(spark, data_dir, "qa_vote_types"), "Id", "Name", "VoteName")


def collated_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.collated_groups(_t(spark, data_dir, "qa_users"), "DisplayName", "name", "users")


def delete_where(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    return T.delete(_t(spark, data_dir, "qa_comments"), F.col("UserId") == user_id)


def copy_table_as(spark: SparkSession, data_dir: str, min_score_exclusive: int = 10) -> DataFrame:
    """High-scoring comments copied into a new table (fails if the table exists)."""
    query = _t(spark, data_dir, "qa_comments").where(F.col("Score") > min_score_exclusive)
    return T.copy_table(query, f"{work_dir(spark, 'copy')}/comments_above")


def post_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, commenters, scores and votes of each post."""
    return Q.post_activity(*[_t(spark, data_dir, n) for n in ("qa_comments", "qa_votes", "qa_vote_types")])


def broken_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, vote types and departments that rows name but that do not exist; inner joins drop these rows."""
    comments, votes, users, types = (_t(spark, data_dir, n) for n in ("qa_comments", "qa_votes", "qa_users", "qa_vote_types"))
    emp, dept = (current_table(spark, data_dir, spec) for spec in (EMP, DEPT))
    found = None
    for table, rows, column, targets, key in (
        ("qa_comments", comments, "UserId", users, "Id"),
        ("qa_votes", votes, "UserId", users, "Id"),
        ("qa_votes", votes, "VoteTypeId", types, "Id"),
        ("emp", emp, "deptno", dept, "deptno"),
    ):
        part = Q.broken_references(rows, column, targets, key).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "rows")
        found = part if found is None else found.unionByName(part)
    return found
