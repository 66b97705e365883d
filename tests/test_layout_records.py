"""Reports use the layouts that exist, and column types follow the database."""

import pytest
from pyspark.sql import functions as F

from rowtide.plans import layouts
from rowtide.session import load


def test_reports_take_existing_layouts_and_flag_stale_ones(spark, data_root, scratch, monkeypatch):
    for table in ("qa_comments", "qa_votes"):
        load(spark, f"{data_root}/sf0.001", table).write.parquet(f"{scratch}/{table}.parquet")
    first = {(r["table_name"], r["layout"]): r["in_sync"] for r in layouts.layout_inventory(spark, scratch).collect()}
    assert first == {("qa_comments", "clustered_score"): True, ("qa_comments", "covering_score_user"): True,
                     ("qa_comments", "bucketed_post"): True, ("qa_votes", "bucketed_post"): True}

    def unwanted(*args, **kwargs):
        raise AssertionError("all layouts exist, so none may be built")

    for name in ("build_clustered", "build_covering", "build_bucketed"):
        monkeypatch.setattr(layouts, name, unwanted)
    comments = load(spark, scratch, "qa_comments")
    comments.orderBy("Id").limit(1).withColumn("Id", F.lit(-1).cast("bigint")).write.mode("append").parquet(f"{scratch}/qa_comments.parquet")
    now = {(r["table_name"], r["layout"]): r["in_sync"] for r in layouts.layout_inventory(spark, scratch).collect()}
    assert now == {k: k[0] == "qa_votes" for k in first}
    assert {r["layout"] for r in layouts.scan_cost(spark, scratch).collect()} == {"base", "clustered_score", "covering_score_user", "bucketed_post"}
    assert layouts.layout_sizes(spark, scratch).count() == 6
