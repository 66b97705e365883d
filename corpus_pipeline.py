"""From raw documents to a training order, in five stages.

Each stage takes what the one before it kept, and its result is a Parquet table in a folder of the run.
A lost executor therefore costs work of its own stage only. Each run starts from the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.benchmark_leaks import without_leaks
from rowtide.llm.near_duplicates import drop_near_duplicates
from rowtide.llm.quality import grade_texts, grades_from_labels, train_grades
from rowtide.llm.repeated_passages import without_repeated_passages
from rowtide.llm.source_mixing import mix_sources
from rowtide.session import load, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that a grader trained on the ``labels`` table holds for good."""
    model = train_grades(docs, grades_from_labels(load(spark, data_dir, "labels")))
    return grade_texts(docs, model).where("keep").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the passages of 200 bytes that stand elsewhere, too."""
    cut = without_repeated_passages(docs, length=200)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no item of the ``benchmark`` table; below 40 letters an item may stand there by chance."""
    return without_leaks(docs, load(spark, data_dir, "benchmark"), shortest=40)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A random order in which large sources weigh less than their size."""
    return mix_sources(docs, smoothing=0.5, seed=1)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_test_items),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs, path = load(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for place, (name, stage) in enumerate(STAGES, 1):
        target = f"{path}/{place}-{name.replace(' ', '-')}"
        stage(spark, docs, data_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
