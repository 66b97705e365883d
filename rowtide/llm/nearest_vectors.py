"""Find the nearest vectors of many questions through binary codes.

A rotation learned on a sample turns each vector into a code of 64 signs, so that near
vectors differ in few bits. The sample also tells within how many bits the true neighbours
lie. A code is cut into four parts of 16 bits, and each part is indexed. Two codes that
differ in at most ``r`` bits differ in at most ``r // 4`` of them in some part. Looking up
all values that near in each index therefore finds every code within the radius. The found
vectors are then compared in full.

The vectors are dealt at random into shards, each with an index of its own. Every question
visits every shard and brings back its best few from each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import shared_root, work_dir

BITS, PART = 64, 16

#: Different vectors from which rotation and radius are learned at most, and numbers in them.
SAMPLE_ROWS, SAMPLE_NUMBERS = 16_384, 1 << 22

#: Share of the sample's true neighbours that the radius takes in. Over more rows neighbours are nearer.
COVERED = 0.98

#: Different vectors in a shard at most; a task holds one shard in memory.
SHARD_ROWS = 200_000

_WEIGHT = np.array([i.bit_count() for i in range(1 << PART)], np.uint8)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class Coder:
    """A learned rotation, and the radius within which neighbours lie."""

    center: np.ndarray
    turn: np.ndarray
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector its code in parts of 16 bits."""
        signs = (unit(vectors) - self.center) @ self.turn > 0
        return np.packbits(signs, axis=1).view(np.uint16)


def learn_coder(sample: np.ndarray, k: int, rounds: int = 40, questions: int = 1_000) -> Coder:
    """Turn the principal axes until the signs lie as near to the vectors as they can."""
    sample = unit(sample)
    center = sample.mean(axis=0)
    axes = np.linalg.svd(sample - center, full_matrices=False)[2][:BITS]
    flat = (sample - center) @ axes.T
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(BITS, BITS)))[0][: len(axes)]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ turn > 0, 1.0, -1.0), full_matrices=False)
        turn = left @ right
    coder = Coder(center, axes.T @ turn, BITS)
    codes, asked = coder.codes(sample), min(questions, len(sample))
    apart = []
    for i in range(asked):
        score = sample @ sample[i]
        score[i] = -2
        near = np.argpartition(-score, min(k, len(score) - 1))[:k]
        apart.append(_WEIGHT[codes[near] ^ codes[i]].sum(axis=1))
    return Coder(center, coder.turn, int(np.ceil(np.quantile(np.concatenate(apart), COVERED))))


class PartIndex:
    """Rows by each part of their codes."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.parts = codes, []
        for part in codes.T:
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            self.parts.append((order, values, starts, np.append(starts[1:], len(order))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        reach = radius // len(self.parts)
        for own, (order, values, starts, ends) in zip(code, self.parts, strict=True):
            if reach == 0:
                at = np.searchsorted(values, own)
                near = np.arange(at, at + 1) if at < len(values) and values[at] == own else np.zeros(0, np.int64)
            else:
                near = np.flatnonzero(_WEIGHT[values ^ own] <= reach)
            size = ends[near] - starts[near]
            found[order[np.repeat(starts[near] - np.cumsum(size) + size, size) + np.arange(size.sum())]] = True
        rows = np.flatnonzero(found)
        return rows[_WEIGHT[self.codes[rows] ^ code].sum(axis=1) <= radius]


def _sound(kind: type) -> Callable:
    """Vectors as bytes, without those that have no direction."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("vector"):
                values = None
                if vector.is_valid and len(vector) and not vector.values.null_count:
                    values = vector.values.to_numpy(zero_copy_only=False).astype(kind)
                    length = np.sqrt((values.astype(np.float64) ** 2).sum())
                    values = values if np.isfinite(length) and length > 0 else None
                packed.append(None if values is None else values.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("asks"), pa.array(packed, pa.binary())], ["id", "asks", "vector"])

    return read


def _numbers(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1).astype(np.float64)


def _search(coder, kind: type, most: int) -> Callable:
    """Rows of a shard come first, then the questions to it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, index = None, [], None
        for batch in batches:
            edges = np.flatnonzero(np.diff(batch.column("shard").to_numpy())) + 1
            for first, last in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                rows = batch.slice(first, last - first)
                if not rows.num_rows:
                    continue
                if rows.column("shard")[0].as_py() != shard:
                    shard, held, index = rows.column("shard")[0].as_py(), [], None
                base = int(np.searchsorted(rows.column("question").fill_null(-1).to_numpy(), 0))
                if base:
                    held.append(rows.slice(0, base))
                if base == rows.num_rows or not held:
                    continue
                if index is None:
                    table = pa.Table.from_batches(held)
                    vectors = _numbers(table["vector"], kind)
                    lengths, members = np.sqrt((vectors * vectors).sum(axis=1)), table["members"].combine_chunks()
                    index = PartIndex(coder.value.codes(vectors))
                asked = rows.slice(base)
                wanted = _numbers(asked.column("vector"), kind)
                whose, scores, found = [], [], []
                for i, (vector, code) in enumerate(zip(wanted, coder.value.codes(wanted), strict=True)):
                    radius = coder.value.radius
                    near = index.within(code, radius)
                    while len(near) < min(most, len(vectors)):
                        radius += len(index.parts)
                        near = index.within(code, radius)
                    score = (vectors[near] * vector).sum(axis=1) / (lengths[near] * np.sqrt((vector * vector).sum()))
                    best = np.argsort(-score, kind="stable")[:most]
                    whose.append(np.full(len(best), i))
                    scores.append(score[best])
                    found.append(near[best])
                yield pa.RecordBatch.from_arrays(
                    [asked.column("question").take(pa.array(np.concatenate(whose))), pa.array(np.concatenate(scores)), members.take(pa.array(np.concatenate(found)))],
                    ["question", "score", "members"],
                )

    return search


def nearest_vectors(vectors: DataFrame, asks: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row where ``asks`` holds, its ``k`` nearest other rows by cosine.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id under ``id_column`` and ``score``,
    the cosine in double precision; nearest first, ties to the smaller id. If there are fewer
    other rows, all are returned. The search is approximate: the radius takes in 98 % of the
    true neighbours within a sample, and more over more rows.

    Vectors that are null, empty or zero, or hold a null or non-finite number, take no part, nor
    do those whose number of dimensions is not the sample's most common one. Rows that repeat an
    id or a vector are rows of their own. Without a sound vector the result is empty. Other
    columns are ignored.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "nearest-vectors")
    shared_root(spark)
    id_type, whole = vectors.schema[id_column].dataType.simpleString(), vectors.schema[vector_column].dataType.simpleString()
    kind = np.float32 if whole == "array<float>" else np.float64
    read = vectors.select(vectors[id_column].alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"), vectors[vector_column].cast("array<float>" if kind is np.float32 else "array<double>").alias("vector"))
    sound = read.mapInArrow(_sound(kind), f"id {id_type}, asks boolean, vector binary").where("vector is not null")
    sound.withColumn("key", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")

    # Equal vectors are searched once. Of each, the smallest ids are enough: one may be the question's own row.
    order = Window.partitionBy("vector").orderBy(F.col("id").asc_nulls_last(), "key")
    firsts = rows.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k + 1)
    firsts.groupBy("vector").agg(F.array_sort(F.collect_list(F.struct("nth", "id", "key"))).alias("members")).write.parquet(f"{path}/different")
    different = spark.read.parquet(f"{path}/different")
    rows.where("asks").select("vector").distinct().withColumn("question", F.monotonically_increasing_id()).write.parquet(f"{path}/questions")
    questions = spark.read.parquet(f"{path}/questions")

    schema = f"query_id {id_type}, rank int, `{id_column}` {id_type}, score double"
    sizes = different.select(F.octet_length("vector").alias("size")).groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    same = F.octet_length("vector") == sizes["size"]
    wanted = max(k + 2, min(SAMPLE_ROWS, SAMPLE_NUMBERS * np.dtype(kind).itemsize // sizes["size"]))
    sample = different.where(same).select("vector").orderBy(F.xxhash64("vector"), "vector").limit(wanted).toArrow()
    coder = spark.sparkContext.broadcast(learn_coder(_numbers(sample["vector"], kind), k))

    shards = max(-(-sizes["count"] // SHARD_ROWS), 4 * spark.sparkContext.defaultParallelism)
    base = different.where(same).select(F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), F.lit(None).cast("long").alias("question"), F.expr("members[0].id").alias("first"), "vector", "members")
    visits = questions.where(same).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "question", F.lit(None).cast(id_type).alias("first"), "vector", F.lit(None).cast(base.schema["members"].dataType).alias("members"))
    dealt = base.union(visits).repartition("shard").sortWithinPartitions("shard", F.col("question").asc_nulls_first(), F.col("first").asc_nulls_last())
    member_type = base.schema["members"].dataType.simpleString()
    hits = dealt.mapInArrow(_search(coder, kind, k + 1), f"question long, score double, members {member_type}")

    nearest = Window.partitionBy("question").orderBy(F.desc("score"), F.expr("members[0].id").asc_nulls_last())
    best = hits.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1).select("question", "score", "members")
    asking = rows.where("asks").join(questions, "vector").select("question", F.col("id").alias("query_id"), F.col("key").alias("own"))
    pairs = asking.join(best, "question").select("query_id", "own", "score", F.explode("members").alias("member")).where("member.key != own")
    final = Window.partitionBy("own").orderBy(F.desc("score"), F.col("member.id").asc_nulls_last(), "member.key")
    ranked = pairs.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("member.id").alias(id_column), "score")
