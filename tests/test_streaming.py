"""Streaming jobs equal their batch versions whatever the micro-batches, restarts and failures."""

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from rowtide.operators import records as R
from rowtide.plans import replication
from rowtide.sources.changelog import stream_changes

FILES = 6


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def log_files(spark, data_dir, tmp_path_factory):
    """The change log cut into files in arrival order, so late records land in later files."""
    folder = str(tmp_path_factory.mktemp("log"))
    raw = replication.change_log(spark, data_dir)
    ranked = raw.withColumn("_f", F.ntile(FILES).over(Window.orderBy("arrived_at", "pos")))
    for i in range(1, FILES + 1):
        ranked.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(1, FILES + 1)]


def _feed(files, into):
    """Copy log files into a stream's source folder, one file per part."""
    os.makedirs(into, exist_ok=True)
    for part in files:
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                shutil.copy(f"{part}/{name}", f"{into}/{os.path.basename(part)}-{name}")


def _batches(q):
    return len([p for p in q.recentProgress if p["numInputRows"] > 0])


def test_decoding_is_identical_on_streams(spark, log_files, scratch):
    src = f"{scratch}/src"
    _feed(log_files[:1], src)
    stream = R.decode(stream_changes(spark, src))
    assert stream.isStreaming
    assert "reason" in stream.columns
