"""Statistics over a raw change log: per-topic summaries, key skew and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import per_group, shared_root


def topic_summary_parts(raw: DataFrame) -> DataFrame:
    """Mergeable per-topic partials: counts and ranges (distinct keys are counted separately)."""
    return raw.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.min("pos").alias("min_pos"),
        F.max("pos").alias("max_pos"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )


def merge_topic_summary(parts: DataFrame, topic_keys: DataFrame) -> DataFrame:
    """Combine partials and distinct (topic, key) pairs into the topic summary."""
    totals = parts.groupBy("topic").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("tombstones").cast("bigint").alias("tombstones"),
        F.min("min_pos").alias("min_pos"),
        F.max("max_pos").alias("max_pos"),
        F.min("first_arrival").alias("first_arrival"),
        F.max("last_arrival").alias("last_arrival"),
    )
    keys = topic_keys.where(F.col("key").isNotNull()).groupBy("topic").agg(
        F.count_distinct("key").alias("distinct_keys")
    )
    return totals.join(keys, "topic", "left").select(
        "topic", "records", F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        "tombstones", "min_pos", "max_pos", "first_arrival", "last_arrival",
    )


def topic_summary(raw: DataFrame) -> DataFrame:
    """Per topic: records, distinct non-NULL keys, tombstones, pos range and arrival range."""
    return merge_topic_summary(topic_summary_parts(raw), raw.select("topic", "key"))


def key_skew_profile(raw: DataFrame, rare: float = 0.0001, dominant: float = 0.01) -> DataFrame:
    """Each key's share of its topic's records, classed rare, middling or dominant.

    Counts are combined map-side, so a hot key does not load one task; topic
    totals are a small per-topic frame, counted straight from the log and
    broadcast to the per-key counts.
    """
    keyed = raw.where(F.col("key").isNotNull())
    per_key = keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_group(keyed.groupBy("topic").agg(F.count(F.lit(1)).alias("_total")))
    share = F.col("records") / F.col("_total")
    return per_key.join(totals, "topic").select(
        "topic", "key", "records", share.alias("share"),
        F.when(share >= dominant, "dominant").when(share < rare, "rare").otherwise("middling").alias("class"),
    )


def approx_keys(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact records and an HLL estimate of distinct non-NULL keys per topic.

    The sketch merges map-side, so no distinct (topic, key) pairs are shuffled.
    With 2**14 buckets the relative error is about 0.8 %, and small key sets are
    held as an exact coupon list.
    """
    return raw.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("key"), lg_config_k)).cast("double").alias("approx_keys"),
    )


def out_of_order(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Records that arrived after a record of the same topic and key with a higher pos.

    ``overtaken_by`` is the highest pos among rows of the key that arrived strictly
    earlier; rows without an arrival time take no part. The records are
    range-partitioned by (topic, key, arrival time). Range bounds are sampled by
    row count, so a hot key's arrivals are cut into many ranges of similar size
    however short the time they span, and rows with equal arrival time always
    share a range. A window inside each range finds earlier rows of the same
    range, and a running maximum over the per-range summary (at most
    ``partitions`` rows per key) covers earlier ranges. The tagged records are
    checkpointed, so a retried task sees the same ranges.
    """
    spark = raw.sparkSession
    shared_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    recs = (
        raw.where(F.col("key").isNotNull() & F.col("arrived_at").isNotNull())
        .select("topic", "key", "pos", "arrived_at", F.unix_micros("arrived_at").alias("_t"))
        .repartitionByRange(n, "topic", "key", "_t")
        .withColumn("_chunk", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inner = Window.partitionBy("topic", "key", "_chunk").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    recs = recs.withColumn("_in_chunk", F.max("pos").over(inner))
    chunks = recs.groupBy("topic", "key", "_chunk").agg(F.max("pos").alias("_chunk_max"))
    before = Window.partitionBy("topic", "key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_earlier", F.max("_chunk_max").over(before)).drop("_chunk_max")
    joined = recs.join(chunks, ["topic", "key", "_chunk"])
    overtaken = F.greatest("_in_chunk", "_earlier")
    return joined.where(overtaken > F.col("pos")).select(
        "topic", "key", "pos", "arrived_at", overtaken.alias("overtaken_by")
    )


def dedupe_redeliveries(raw: DataFrame) -> DataFrame:
    """One row per distinct (topic, pos, key, value), with headers and arrival of its first copy."""
    first = raw.groupBy("topic", "pos", "key", "value").agg(
        F.min_by(F.struct("arrived_at", "headers"), F.col("arrived_at")).alias("_f")
    )
    return first.select("topic", "pos", "key", "value", F.col("_f.headers").alias("headers"),
                        F.col("_f.arrived_at").alias("arrived_at"))


def replication_lag(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: how far arrival trails the source commit time, in seconds.

    Uses decodable records that carry a source time. Percentiles come from
    ``percentile_approx`` sketches, which merge map-side, so no task gathers a
    topic's records; ``accuracy`` bounds the rank error at about 1/accuracy.
    """
    lag = (F.unix_micros("arrived_at") - F.col("source_ts_ms") * 1000) / 1e6
    recs = decoded.where(F.col("reason").isNull() & F.col("source_ts_ms").isNotNull()).select("topic", lag.alias("lag"))
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag", 0.5, accuracy).alias("p50_lag_s"),
        F.percentile_approx("lag", 0.95, accuracy).alias("p95_lag_s"),
        F.max("lag").alias("max_lag_s"),
    )
