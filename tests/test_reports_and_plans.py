"""Jobs without a fixed answer, tested by their laws, and the shape of key physical plans."""

import pytest
from pyspark.sql import functions as F

from rowtide.operators import changes as C
from rowtide.operators import layout as Lo
from rowtide.plans import layouts, logs, qa, replication
from rowtide.session import load
from rowtide.specs import PERSON


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_approx_keys_within_five_percent_and_exact_when_small(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r["topic"]: (r["records"], r["approx_keys"]) for r in logs.approx_keys_per_topic(spark, data_dir).collect()}
    raw = replication.change_log(spark, data_dir)
    exact = {r["topic"]: (r["n"], r["k"]) for r in raw.groupBy("topic").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("k")).collect()}
    assert got.keys() == exact.keys()
    for topic, (n, k) in exact.items():
        assert got[topic][0] == n
        if k <= 100:
            assert got[topic][1] == k
        else:
            assert abs(got[topic][1] - k) <= 0.05 * k


def test_sample_rows_are_real_rows(spark, data_dir):
    sample = qa.sample_rows(spark, data_dir)
    assert sample.count() == 100
    assert sample.exceptAll(load(spark, data_dir, "qa_comments")).count() == 0


def test_row_provenance_points_at_each_row(spark, data_dir):
    prov = layouts.row_provenance(spark, data_dir)
    assert prov.count() == load(spark, data_dir, "qa_votes").count()
    assert prov.select("file_path", "row_index").distinct().count() == prov.count()
    assert prov.where("row_index < 0").count() == 0


def test_layout_reports(spark, data_dir):
    lays = layouts.all_layouts(spark, data_dir)
    comments = load(spark, data_dir, "qa_comments").count()
    sizes = {(r["table_name"], r["layout"]): r for r in Lo.sizes(spark, lays).collect()}
    assert sizes[("qa_comments", "clustered_score")]["rows"] == comments
    assert all(r["files"] >= 1 and r["mb"] >= 0 for r in sizes.values())
    inv = {(r["table_name"], r["layout"]): r for r in Lo.inventory(
        spark, {"qa_comments": load(spark, data_dir, "qa_comments"), "qa_votes": load(spark, data_dir, "qa_votes")},
        [lay for lay in lays if lay.kind != "base"]).collect()}
    assert all(r["in_sync"] for r in inv.values())
    stale = Lo.inventory(spark, {"qa_comments": load(spark, data_dir, "qa_comments").where("Id % 2 = 0")},
                         [lay for lay in lays if lay.layout == "clustered_score"]).first()
    assert stale["in_sync"] is False
    cost = {r["layout"]: r for r in Lo.scan_cost(spark, [lay for lay in lays if lay.table_name == "qa_comments"], "Score", 11, None).collect()}
    matching = load(spark, data_dir, "qa_comments").where("Score >= 11").count()
    assert {r["matching_rows"] for r in cost.values()} == {matching}
    assert cost["clustered_score"]["rows_to_read"] < cost["base"]["rows_to_read"]


def test_clustered_copy_spreads_the_dominant_score(spark, data_dir, scratch):
    path = Lo.cluster(load(spark, data_dir, "qa_comments"), layouts.CLUSTER_KEYS, f"{scratch}/c", 8)
    per_file = spark.read.parquet(path).groupBy(F.col("_metadata.file_path")).agg(F.min("Score").alias("lo"), F.max("Score").alias("hi"))
    zero_only = per_file.where("lo = 0 AND hi = 0").count()
    assert zero_only >= 2


def test_covering_copy_replace_switches_readers(spark, data_dir, scratch):
    name, first = layouts.build_covering(spark, data_dir, scratch)
    _, second = layouts.build_covering(spark, data_dir, scratch, name=name, replace=True)
    assert first != second
    assert spark.table(name).inputFiles()[0].find(second.rsplit("/", 1)[-1]) >= 0
    with pytest.raises(ValueError):
        layouts.build_covering(spark, data_dir, scratch, name=name)


def test_filters_reach_the_parquet_scan(spark, data_dir):
    df = qa.comments_above_score(spark, data_dir)
    text = plan(df)
    assert "PushedFilters: [IsNotNull(Score), GreaterThan(Score,10)]" in text
    assert "ReadSchema: struct<Score:int,Text:string,CreationDate:timestamp_ntz>" in text
    topic = replication.topic_records(spark, data_dir, PERSON.topic)
    assert "EqualTo(topic,pgsrc.public.person)" in plan(topic)


def test_bucketed_join_needs_no_exchange_between_the_copies(spark, data_dir, scratch):
    votes, comments = layouts.build_bucketed(spark, data_dir, scratch, buckets=8)
    # Both sides large: no broadcast, so the join must use the bucketing.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(comments).select("PostId", "UserId").join(spark.table(votes).select("PostId", "VoteTypeId"), "PostId")
        text = plan(joined)
        pairs = layouts.bucketed_comment_votes_count(spark, votes, comments, data_dir)
        agg_text = plan(pairs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "Exchange" not in text
    # Per-post vote counts and their join with comments stay on the bucketing too.
    assert "Exchange hashpartitioning(PostId" not in agg_text


def test_settling_uses_partial_aggregation_not_a_window(spark, data_dir):
    changes = C.changes_from_rows(replication.topic_records(spark, data_dir, PERSON.topic), PERSON)
    text = plan(C.apply_changes(changes, PERSON.keys))
    assert "partial_max_by" in text and "Window" not in text


@pytest.mark.parametrize("job", [replication.replicate_person, replication.replicate_all_tables, qa.comment_votes,
                                 logs.out_of_order_changes, replication.schema_history])
def test_no_python_evaluation_in_plans(spark, data_dir, job):
    text = plan(job(spark, data_dir))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_out_of_order_window_is_partitioned_by_arrival_chunk(spark, data_dir):
    text = plan(logs.out_of_order_changes(spark, data_dir))
    assert "Window" in text and "_chunk" in text


def test_comment_votes_count_never_builds_pairs(spark, data_dir):
    text = plan(qa.comment_votes_count(spark, data_dir))
    assert text.count("HashAggregate") >= 4


def test_replication_lag_matches_exact_statistics(spark, data_dir):
    import numpy as np

    from rowtide.operators import records as R

    got = {r["topic"]: r for r in logs.replication_lag(spark, data_dir).collect()}
    decoded = R.decode(replication.change_log(spark, data_dir).where(~R.is_heartbeat()))
    lags = (
        decoded.where("reason IS NULL AND source_ts_ms IS NOT NULL")
        .select("topic", ((F.unix_micros("arrived_at") - F.col("source_ts_ms") * 1000) / 1e6).alias("lag"))
        .toPandas()
    )
    assert set(got) == set(lags["topic"])
    for topic, group in lags.groupby("topic"):
        values = np.sort(group["lag"].to_numpy())
        r = got[topic]
        assert r["records"] == len(values)
        assert r["max_lag_s"] == pytest.approx(values[-1])
        for q, col in ((0.5, "p50_lag_s"), (0.95, "p95_lag_s")):
            rank = np.searchsorted(values, r[col], side="left")
            assert abs(rank / len(values) - q) <= 0.01 + 1 / len(values)


def test_per_topic_joins_broadcast_even_when_size_estimates_are_large(spark, data_dir):
    # With automatic broadcasts off the planner would shuffle both sides on the topic alone,
    # sending each topic's records to one task; the per-topic side must still be broadcast.
    from rowtide.operators import logstats

    raw = replication.change_log(spark, data_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = [
            plan(logstats.key_skew_profile(raw)),
            plan(C.schema_violations(replication.decoded_records(spark, data_dir))),
            plan(replication.settle_targets(replication.routed_changes(raw))[0]),
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for text in texts:
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
