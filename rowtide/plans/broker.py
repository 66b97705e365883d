"""Jobs over a message broker's own records."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import broker as B
from rowtide.operators import changes as C
from rowtide.operators import tables as T
from rowtide.session import load, table_path, work_dir
from rowtide.sources.changelog import stream_changes
from rowtide.specs import BROKER_SCHEMA, DECLARED_ADDRESS, PERSON_ADDRESS
from rowtide.streaming.broker import BrokerTableStream
from rowtide.streaming.jobs import run_to_end


def stream_from_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """The addresses of each person, kept current by a stream of broker records."""
    out = work_dir(spark, "stream-broker")
    target = BrokerTableStream(spark, PERSON_ADDRESS, f"{out}/target")
    stream = stream_changes(spark, table_path(data_dir, "broker_log"), schema=BROKER_SCHEMA)
    run_to_end(stream, target.process, f"{out}/checkpoint")
    return target.read().select(*PERSON_ADDRESS.column_names)


def consumer_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group has read the log, and how many records still wait."""
    return B.consumer_pending(load(spark, data_dir, "consumer_offset"), load(spark, data_dir, "broker_log"))


def load_declared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current addresses loaded into a table that enforces its types and lengths.

    The table is created in the catalog under a name of this run's own. An address that does not fit goes
    to a quarantine with every reason; an earlier version of it is not loaded in its place.
    """
    out = work_dir(spark, "declared-addresses")
    spec = dataclasses.replace(DECLARED_ADDRESS, name=f"dream_address_{out.rsplit('-', 1)[-1]}")
    decoded = B.decode_keyed(load(spark, data_dir, "broker_log"), spec, typed=False)
    B.rejected(decoded).write.parquet(f"{out}/malformed")
    # Values stay text until the declared rules have judged them.
    sent = decoded.where(F.col("reason").isNull()).select(
        "id", *[F.col("fields")[c].alias(c) for c in spec.value_columns],
        F.struct("offset", "partition").alias("_pos"), F.col("value").isNull().alias("_deleted"))
    C.live(C.apply_changes(sent, spec.keys)).write.parquet(f"{out}/current")
    fits, misfits = T.conform(spark.read.parquet(f"{out}/current"), spec)
    misfits.write.parquet(f"{out}/quarantine")
    name = T.create_table(spark, spec, f"{out}/table")
    fits.select(*spec.column_names).write.insertInto(name)
    return spark.table(name)
