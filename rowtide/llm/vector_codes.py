"""Short codes for vectors: each part of a vector is replaced by the number of the nearest of a few entries.

Components become whole numbers, so all distances are exact. Vectors are kept in blocks. In each
dimension a block lists its distinct values once, and a vector holds their positions in that list.
The squared differences of all listed values to all entries form a small table; the distance of a
part is then a sum of look-ups, and no difference is taken twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.llm.texts import packed
from rowtide.session import per_group, work_dir

#: Most components of one block; the arrays built from them take about 30 times as many bytes.
BLOCK = 1 << 20
#: Components are whole numbers below this. Squared distances of up to 500 of them fit 64 bits.
LARGEST = 1 << 26


@dataclass
class Codebooks:
    """The entries of each part: an array of shape (entries, components) for every part, in order."""

    parts: list[np.ndarray]

    def sha256(self) -> str:
        """Hash of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(str(x) for p in self.parts for x in p.ravel().tolist()).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """Whether a vector has no null and no non-finite component. Never null."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(sound, F.lit(False))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), width)


def _blocks(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``row, vector`` as blocks: the rows, each dimension's distinct values, and every vector's positions in them."""
    rows = T.ArrayType(vectors.schema["row"].dataType)
    schema = T.StructType([T.StructField("rows", rows), T.StructField("values", T.ArrayType(T.ArrayType(T.LongType()))),
                           T.StructField("positions", T.BinaryType())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, BLOCK // max(1, width))
            for first in range(0, batch.num_rows, step):
                part = batch.slice(first, step)
                x = np.floor(_matrix(part.column("vector"), width).astype(np.float64) * scale)
                if x.size and np.abs(x).max() >= LARGEST:
                    raise ValueError(f"a component times {scale} is {LARGEST} or more; use a smaller scale")
                found = [np.unique(column, return_inverse=True) for column in x.astype(np.int64).T]
                positions = np.array([inverse for _, inverse in found], np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), pa.concat_arrays([part.column("row")])),
                    pa.array([[values for values, _ in found]], pa.list_(pa.list_(pa.int64()))),
                    pa.array([positions.tobytes()], pa.binary()),
                ], ["rows", "values", "positions"])

    return vectors.mapInArrow(build, schema)


def _opened(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray], np.ndarray]]:
    """Each block of a batch: its place there, the values of each dimension, and the positions by dimension."""
    for i in range(batch.num_rows):
        values = [np.array(v, np.int64) for v in batch.column("values")[i].as_py()]
        positions = np.frombuffer(batch.column("positions")[i].as_py(), np.int32)
        yield i, values, positions.reshape(len(values), -1) if values else positions.reshape(0, 0)


def _nearest(values: list[np.ndarray], positions: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each vector's part (of equal ones, the first) and its squared distance."""
    distance = np.zeros((positions.shape[1], len(entries)), np.int64)
    for listed, place, component in zip(values, positions, entries.T, strict=True):
        distance += ((listed[:, None] - component) ** 2)[place]
    best = distance.argmin(1)
    return best, distance[np.arange(len(best)), best]


def _moved(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry at the mean of the parts that are nearest to it, rounded down; unused ones stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(p), p.shape[1] + 1), np.int64) for p in books.parts]
        for batch in batches:
            for _, values, positions in _opened(batch):
                first = 0
                for entries, held in zip(books.parts, total, strict=True):
                    own = slice(first, first + entries.shape[1])
                    best, _ = _nearest(values[own], positions[own], entries)
                    held[:, 0] += np.bincount(best, minlength=len(entries))
                    for d, (listed, place) in enumerate(zip(values[own], positions[own], strict=True), 1):
                        np.add.at(held[:, d], best, listed[place])
                    first = own.stop
        yield pa.RecordBatch.from_pylist([
            {"part": p, "entry": e, "sums": row.tolist()} for p, held in enumerate(total) for e, row in enumerate(held) if row[0]
        ], pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("sums", pa.list_(pa.int64()))]))

    found = blocks.select("values", "positions").mapInArrow(sums, "part INT, entry INT, sums ARRAY<BIGINT>")
    added = found.select("part", "entry", F.posexplode("sums").alias("d", "x")).groupBy("part", "entry", "d").agg(F.sum("x").alias("x"))
    totals = {(r["part"], r["entry"], r["d"]): r["x"] for r in added.collect()}
    parts = [p.copy() for p in books.parts]
    for p, entries in enumerate(parts):
        for e in range(len(entries)):
            if (p, e, 0) in totals:
                entries[e] = [totals[p, e, d] // totals[p, e, 0] for d in range(1, entries.shape[1] + 1)]
    return Codebooks(parts)


def _coded(blocks: DataFrame, books: Codebooks) -> DataFrame:
    row = blocks.schema["rows"].dataType.elementType
    schema = T.StructType([T.StructField("row", row), T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, values, positions in _opened(batch):
                first, codes, error = 0, [], np.zeros(positions.shape[1], np.int64)
                for entries in books.parts:
                    own = slice(first, first + entries.shape[1])
                    best, distance = _nearest(values[own], positions[own], entries)
                    codes.append(best.astype(np.uint8))
                    error += distance
                    first = own.stop
                code = pa.array([c.tobytes() for c in np.array(codes).T], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("rows")[i].values, code, pa.array(error)], ["row", "code", "error"])

    return blocks.mapInArrow(assign, schema)


def compress_vectors(
    rows: DataFrame, key: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, Codebooks]:
    """A ``code`` of one byte a part for every vector, the squared ``error`` it leaves, and the codebooks.

    Component x becomes floor(``scale`` * x). The codebooks start with the parts of the vectors of the
    smallest keys (null keys come last, equal keys by their vectors) and are fitted to all vectors in
    ``rounds`` rounds. Each vector comes back as the struct ``row`` with all of its columns.

    Left out are rows whose vector is null, empty, or holds a null or non-finite component. Repeated
    rows each count and each return. A table without usable vectors gives no rows and empty codebooks.
    Vectors of different lengths, or of a length that ``parts`` does not divide, raise ``ValueError``,
    as do components too large for exact sums.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has one byte a part, so there are 1 to 256 entries")
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "vector-codes")
    kept = packed(rows, key=rows[f"`{key}`"], vector=rows[f"`{vector}`"]).where(usable(F.col("vector")) & (F.size("vector") > 0))
    shortest, width = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    width = width or 0
    if (shortest or 0) != width or width % parts:
        raise ValueError(f"vectors have {shortest} to {width} components; all need the same number, a multiple of {parts}")
    first = [r[0] for r in kept.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").collect()]
    start = np.floor(np.array(first, np.float64).reshape(len(first), width) * scale).astype(np.int64)
    books = Codebooks(np.split(start, parts, axis=1))

    _blocks(kept.select("row", "vector"), width, scale).write.parquet(path)
    blocks = spark.read.parquet(path)
    for _ in range(rounds if len(first) else 0):
        books = _moved(blocks, books)
    return _coded(blocks, books), books


def with_group_error(coded: DataFrame, group: Column) -> DataFrame:
    """Add ``group_error``, the sum of ``error`` over the rows of equal ``group``; null groups belong together."""
    held = coded.withColumn("_group", group)
    sums = per_group(held.groupBy(F.col("_group").alias("_same")).agg(F.sum("error").alias("group_error")))
    return held.join(sums, F.col("_group").eqNullSafe(F.col("_same")), "left").drop("_group", "_same")
