"""Reports over the raw change log: topics, key skew, distinct keys and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import logstats as LS
from rowtide.plans.replication import change_log


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return LS.topic_summary(change_log(spark, data_dir))


def change_skew_profile(spark: SparkSession, data_dir: str, rare: float = 0.0001, dominant: float = 0.01) -> DataFrame:
    return LS.key_skew_profile(change_log(spark, data_dir), rare, dominant)


def approx_keys_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return LS.approx_keys(change_log(spark, data_dir))


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return LS.out_of_order(change_log(spark, data_dir))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each topic's arrivals trail their source commit times (median, 95th percentile, maximum)."""
    from rowtide.operators.records import decode, is_heartbeat

    return LS.replication_lag(decode(change_log(spark, data_dir).where(~is_heartbeat())))
