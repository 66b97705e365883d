"""Filters, joins, aggregates, unions and diffs over keyed tables.

Everything is declarative so Catalyst pushes filters into the Parquet scan,
prunes columns, and picks the join strategy; adaptive execution splits skewed
join partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.text import fold_case_rtrim, int_div
from rowtide.session import broadcast_if_small, scalar, shared_root

SMALL_LOOKUP_ROWS = 100_000


def project(df: DataFrame, columns: Sequence[str], aliases: dict[str, str] | None = None) -> DataFrame:
    """Chosen columns, renamed through ``aliases``; names resolve without regard to case."""
    aliases = aliases or {}
    return df.select(*[F.col(c).alias(aliases.get(c, c)) for c in columns])


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Rows equal to every given value; a NULL column never equals a value."""
    cond = F.lit(True)
    for c, v in values.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def comments_above(comments: DataFrame, score: int) -> DataFrame:
    return project(comments.where(F.col("Score") > score), ["Text", "CreationDate"])


def comments_with_score(comments: DataFrame, score: int) -> DataFrame:
    """Parameterized query: the argument is bound as a SQL parameter, planned afresh per call."""
    spark = comments.sparkSession
    return spark.sql(
        "SELECT Text, CreationDate FROM {comments} WHERE Score = :score",
        args={"score": score},
        comments=comments,
    )


def users_in_band(users: DataFrame, low: int, high: int) -> DataFrame:
    return users.where(F.col("Reputation").between(low, high)).select("Id", "DisplayName", "Reputation")


def comments_with_authors(comments: DataFrame, users: DataFrame, predicate: Column) -> DataFrame:
    """Filtered comments with their author's name; comments without a matching user drop out."""
    c = comments.where(predicate).select("UserId", "Text", "CreationDate")
    u = users.select(F.col("Id"), F.col("DisplayName").alias("UserName"))
    return c.join(u, c.UserId == u.Id, "inner").select("Text", "CreationDate", "UserName")


def _known_votes(votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    t = broadcast_if_small(vote_types.select(F.col("Id").alias("_tid"), F.col("Name").alias("VoteName")), SMALL_LOOKUP_ROWS)
    return votes.join(t, votes.VoteTypeId == t._tid, "inner").drop("_tid")


def comment_votes(comments: DataFrame, users: DataFrame, votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Comment, author and every vote on the same post with its type name (many-to-many).

    Comments meet their authors first, so the fan-out join on PostId comes last;
    adaptive skew handling splits hot posts across tasks.
    """
    cu = (
        comments.select("PostId", "UserId", "Text", "CreationDate")
        .join(users.select(F.col("Id"), F.col("DisplayName").alias("UserName")), F.col("UserId") == F.col("Id"))
        .select("PostId", "Text", "CreationDate", "UserName")
    )
    v = _known_votes(votes.select(F.col("PostId").alias("_vpost"), "VoteTypeId"), vote_types).select("_vpost", "VoteName")
    return cu.join(v, cu.PostId == v._vpost).select("Text", "CreationDate", "UserName", "VoteName")


def comment_votes_count(comments: DataFrame, users: DataFrame, votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Rows of ``comment_votes`` counted without building them.

    Votes of known type are counted per post, comments with a known author are
    counted per post, and the products are summed: two partial aggregations and
    one join of per-post counts, however hot a post is.
    """
    v = _known_votes(votes.select("PostId", "VoteTypeId"), vote_types).groupBy("PostId").agg(F.count(F.lit(1)).alias("_v"))
    c = (
        comments.select("PostId", "UserId")
        .join(users.select(F.col("Id")), F.col("UserId") == F.col("Id"), "left_semi")
        .groupBy("PostId")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return c.join(v, "PostId").agg(F.coalesce(F.sum(F.col("_c") * F.col("_v")), F.lit(0)).cast("bigint").alias("pairs"))


def self_voted_comments(comments: DataFrame, votes: DataFrame) -> DataFrame:
    """Comments whose author voted on the same post: an equi-join on two columns."""
    c = comments.select(F.col("Id").alias("CommentId"), "PostId", "UserId")
    v = votes.select(F.col("Id").alias("VoteId"), "PostId", "UserId", "VoteTypeId")
    return c.join(v, ["PostId", "UserId"]).select("CommentId", "VoteId", "PostId", "UserId", "VoteTypeId")


def distribution(df: DataFrame, column: str, alias: str = "comments") -> DataFrame:
    """Count per value, most frequent first, ties by value. Counting the column makes a NULL group 0."""
    return df.groupBy(column).agg(F.count(column).alias(alias)).orderBy(F.col(alias).desc(), F.col(column).asc())


def skew_profile(df: DataFrame, column: str, rare: float, dominant: float, alias: str = "comments") -> DataFrame:
    """Each value's share of rows, classed rare, middling or dominant."""
    total = scalar(df.agg(F.count(F.lit(1)).alias("n")), "n") or 0
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(alias))
    share = (F.col(alias) / F.lit(total)) if total else F.lit(None).cast("double")
    return counts.select(
        column, alias, share.alias("share"),
        F.when(share >= dominant, "dominant").when(share < rare, "rare").otherwise("middling").alias("class"),
    )


def sort_desc(df: DataFrame, *columns: str) -> DataFrame:
    """Sort descending by the given columns (names or output aliases)."""
    return df.orderBy(*[F.col(c).desc() for c in columns])


def grouped_sum(df: DataFrame, keys: Sequence[Column | str], value: str, divisor: int, alias: str) -> DataFrame:
    """Sum ``value`` per group, then scale to whole units by integer division (truncating)."""
    summed = df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias("_sum"))
    return summed.withColumn(alias, int_div("_sum", str(divisor))).drop("_sum")


def top(df: DataFrame, n: int, order_by: Sequence[Column] | None = None) -> DataFrame:
    """Any ``n`` rows, or the first ``n`` under ``order_by`` (planned as a take-ordered)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def names_in_bands(users: DataFrame, bands: Sequence[tuple[int, int]], distinct: bool) -> DataFrame:
    parts = [users.where(F.col("Reputation").between(lo, hi)).select("DisplayName") for lo, hi in bands]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.distinct() if distinct else out


def result_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows whose number of occurrences differs between two results, with both counts."""
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = tagged.groupBy(*cols).agg(
        F.sum("_l").cast("bigint").alias("left_count"), F.sum("_r").cast("bigint").alias("right_count")
    )
    return counts.where(F.col("left_count") != F.col("right_count"))


def with_name(df: DataFrame, id_column: str, names: DataFrame, name_id: str, name_column: str, alias: str) -> DataFrame:
    """Resolve an id column to names through a lookup table; unknown ids give NULL, no row repeats."""
    lookup = names.select(F.col(name_id).alias("_nid"), F.col(name_column).alias(alias)).dropDuplicates(["_nid"])
    lookup = broadcast_if_small(lookup, SMALL_LOOKUP_ROWS)
    return df.join(lookup, F.col(id_column) == F.col("_nid"), "left").drop("_nid")


def collated_groups(df: DataFrame, column: str, alias: str, count_alias: str) -> DataFrame:
    """Count rows by a text column; values are equal that differ only in case and trailing blanks."""
    named = df.where(F.col(column).isNotNull()).select(fold_case_rtrim(F.col(column)).alias(alias))
    return named.groupBy(alias).agg(F.count(F.lit(1)).alias(count_alias))


def kth_smallest(df: DataFrame, column: str, k: int, partitions: int | None = None):
    """The value at 0-based rank ``k`` of ``column``, found without sorting everything in one task.

    Values are range-partitioned and checkpointed; one count per partition (a
    short list on the driver) locates the partition holding rank ``k``, and only
    that partition is sorted and scanned.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(column).repartitionByRange(n, column).checkpoint(eager=True)
    tagged = ranged.withColumn("_pid", F.spark_partition_id())
    sizes = sorted(tagged.groupBy("_pid").count().collect(), key=lambda r: r["_pid"])
    seen = 0
    for row in sizes:
        if k < seen + row["count"]:
            part = tagged.where(F.col("_pid") == row["_pid"]).orderBy(column)
            return part.offset(k - seen).first()[column]
        seen += row["count"]
    return None


def post_activity(comments: DataFrame, votes: DataFrame, vote_types: DataFrame) -> DataFrame:
    """Comments and votes of each post side by side.

    Each table is counted by post before the two meet, so no comment is repeated for a vote, and a
    busy post is one row in the join.
    """
    said = comments.groupBy("PostId").agg(
        F.count("*").alias("comments"), F.count_distinct("UserId").alias("commenters"), F.sum("Score").alias("comment_score"))
    counted = votes.groupBy("PostId", "VoteTypeId").agg(F.count("*").alias("_n"))
    named = with_name(counted, "VoteTypeId", vote_types, "Id", "Name", "_name")
    of_type = lambda name: F.sum(F.when(F.col("_name") == name, F.col("_n")))
    voted = named.groupBy("PostId").agg(F.sum("_n").alias("votes"), of_type("UpVote").alias("up_votes"), of_type("DownVote").alias("down_votes"))
    numbers = ["comments", "commenters", "comment_score", "votes", "up_votes", "down_votes"]
    return said.join(voted, "PostId", "full_outer").select("PostId", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers])


def broken_references(rows: DataFrame, column: str, targets: DataFrame, key: str) -> DataFrame:
    """``missing_id`` and ``rows``: values of ``column`` that no target's ``key`` has, and how many rows hold each.

    Values are counted first, so a frequent one is a single row in the join. NULL refers to nothing.
    """
    held = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("bigint").alias("missing_id")).agg(F.count("*").alias("rows"))
    return held.join(targets.select(F.col(key).cast("bigint").alias("missing_id")), "missing_id", "left_anti")


def repeated_groups(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The lowest ``key`` (as ``keep_<key>``) of each group of rows that differ at most in case and trailing blanks."""
    folded = [fold_case_rtrim(F.col(c)).alias(f"_{c}") for c in columns]
    groups = df.groupBy(*folded).agg(F.min(key).alias(f"keep_{key}"), F.count("*").alias("_n"))
    return groups.where("_n > 1").drop("_n")


def repeats(df: DataFrame, groups: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key`` and ``keep_<key>`` of every row that repeats another with a lower key; ``groups`` are those of ``repeated_groups``."""
    folded = df.select(key, *[fold_case_rtrim(F.col(c)).alias(f"_{c}") for c in columns])
    return folded.join(groups, [f"_{c}" for c in columns]).where(F.col(key) != F.col(f"keep_{key}")).select(key, f"keep_{key}")
