"""Jobs that prepare a text corpus: each applies one operator to a whole table of a data folder.

A job is a function of ``(spark, data_dir)``. Parameters of production runs stand here; the
operators take them as arguments.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.benchmark_leaks import find_leaks
from rowtide.llm.fluency import score_fluency
from rowtide.llm.main_text import extract_main_text, train_extractor
from rowtide.llm.near_duplicates import near_duplicate_groups
from rowtide.llm.nearest_vectors import nearest_vectors
from rowtide.llm.quality import grade_texts, grades_from_labels, train_grades
from rowtide.llm.repeated_passages import cut_repeated_passages
from rowtide.llm.sharding import assign_shards
from rowtide.llm.source_mixing import mix_sources
from rowtide.llm.token_counts import count_tokens
from rowtide.llm.url_filter import judge_urls
from rowtide.llm.vector_codes import compress_vectors, with_group_error
from rowtide.session import load

#: Sections of sites that are left out of the corpus, and the parts of them that are wanted.
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without any 200-byte passage that stands elsewhere, too."""
    cut = cut_repeated_passages(load(spark, data_dir, "documents"), length=200)
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of each document, its chance of being good, and whether it is kept."""
    docs = load(spark, data_dir, "documents")
    model = train_grades(docs, grades_from_labels(load(spark, data_dir, "labels")))
    return grade_texts(docs, model).select("row.doc_id", "expected_grade", "chance", "keep")


def wording_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual the wording of each document is within the corpus."""
    return score_fluency(load(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of each document, and whether it exceeds a context of 2,048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(load(spark, data_dir, "documents"), vocabulary, limit=2048)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents, and by how many edits they differ."""
    found = find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training order of the documents in which large sources weigh less than their size."""
    return mix_sources(load(spark, data_dir, "documents"), smoothing=0.5, seed=1)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest_vectors(load(spark, data_dir, "embeddings"), asks=F.col("vec_id") % 50 == 0, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    return judge_urls(load(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page, without what stands around it."""
    found = extract_main_text(load(spark, data_dir, "pages"), train_extractor(spark))
    return found.select("row.page_id", "row.url", "text", "n_chars")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """An eight-byte code for each vector, and the error it leaves for the vector and for its label."""
    coded, books = compress_vectors(load(spark, data_dir, "embeddings"), key="vec_id", vector="embedding", parts=8, entries=16, rounds=6)
    return with_group_error(coded, F.col("row.label")).select(
        "row.vec_id", F.lower(F.hex("code")).alias("code"), "error", F.col("group_error").alias("label_error"),
        F.lit(books.sha256()).alias("codebooks_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of eight shards holds each document, where in it, and where it would go with a ninth."""
    text = F.coalesce("text", F.lit(""))
    docs = load(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, key="doc_id", shards=8).select("row.*", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
