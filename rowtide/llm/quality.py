"""Grade texts with an ordinal regression learned from rated examples.

Ratings are ordered: toxic, poor, good. One weight per hashed feature gives every text a
single score. Ordered thresholds cut the score into grades: the chance of at least grade g
is the logistic function of the score less the g-th threshold. Sharing the weights lets a
few hundred ratings of one grade profit from thousands of another, and gives the expected
grade and the chance of a good one from the same number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import texts
from rowtide.llm.texts import packed

#: Rated rows used for training at most; those with the smallest hashed ids are taken.
TRAINING_ROWS = 12_000

#: Hashed features; collisions are rare among the words of the training rows.
FEATURES = 1 << 18

#: A feature needs this many training rows, or its weight is noise.
LEAST_ROWS = 8

#: Bytes of white space, letters, digits and marks. What is not ASCII counts as a letter.
_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_KINDS = np.full(256, _SIGN, np.uint8)
_KINDS[[9, 10, 11, 12, 13, 32]] = _SPACE
_KINDS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = _LETTER
_KINDS[48:58] = _DIGIT


def features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed place of every different feature: which words, numbers and marks a text holds, how varied and how wordy it is."""
    kind, rows = _KINDS[data], len(ends) - 1
    first = np.ones(len(data), bool)
    first[1:] = kind[1:] != kind[:-1]
    first[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    stops, own = np.append(starts[1:], len(data)), kind[starts]
    starts, stops, own = starts[own != _SPACE], stops[own != _SPACE], own[own != _SPACE]
    # Long runs of marks are cut, and all numbers are one feature.
    stops = np.where(own == _SIGN, np.minimum(stops, starts + 4), stops)
    token = texts.SpanHash(texts.lowered(data)).spans(starts, stops)
    token[own == _DIGIT] = 0
    row = np.searchsorted(ends, starts, "right") - 1
    found = np.unique((row.astype(np.uint64) << np.uint64(32)) | (token % np.uint64(FEATURES)))
    row_of = (found >> np.uint64(32)).astype(np.int64)
    size = np.bincount(row, minlength=rows)
    some, least = np.flatnonzero(size), np.maximum(size, 1)
    measures = [10 * np.bincount(row_of, minlength=rows) // least, 10 * np.bincount(row[own != _LETTER], minlength=rows) // least, np.ceil(np.log2(size + 1)).astype(np.int64)]
    places = [texts.mixed((m[some] * 4 + i + 1).astype(np.uint64)) % np.uint64(FEATURES) for i, m in enumerate(measures)]
    return np.concatenate([row_of, *[some] * len(places)]), np.concatenate([found & np.uint64(0xFFFFFFFF), *places]).astype(np.int64)


@dataclass(frozen=True)
class GradeModel:
    """Feature weights, and the ascending thresholds of grades 1, 2 ..."""

    weights: np.ndarray
    thresholds: tuple[float, ...]

    def chance(self, score: Column, grade: int) -> Column:
        """The probability of at least ``grade``."""
        return 1 / (1 + F.exp(F.lit(self.thresholds[grade - 1]) - score))


def fit_grades(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, penalty: float = 1.0, steps: int = 250) -> GradeModel:
    """Fit weights and thresholds to the likelihood of all rated rows by gradient steps (Adam)."""
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    place = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    common = np.bincount(place, minlength=FEATURES) >= LEAST_ROWS
    owner, place = owner[common[place]], place[common[place]]
    used, place = np.unique(place, return_inverse=True)
    n = max(1, len(rows))
    # The first threshold is free, the others are steps above it, kept positive as exponentials.
    x = np.concatenate([np.zeros(len(used)), [-1.0], np.zeros(n_grades - 2)])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    edge = lambda t, s: 1 / (1 + np.exp(np.clip(t - s, -35, 35)))
    for step in range(1, steps + 1):
        w, first, gaps = x[: len(used)], x[len(used)], np.exp(x[len(used) + 1 :])
        thresholds = np.concatenate([[first], first + np.cumsum(gaps)])
        score = np.bincount(owner, w[place], minlength=len(rows))
        above = np.stack([np.ones(len(rows)), *(edge(t, score) for t in thresholds), np.zeros(len(rows))])
        lower, upper = above[grades, np.arange(len(rows))], above[grades + 1, np.arange(len(rows))]
        by_score = 1 - lower - upper
        slope = above * (1 - above)
        chance = np.maximum(lower - upper, 1e-12)
        by_threshold = np.array([np.sum(np.where(grades == g, slope[g] / chance, 0)) * -1 + np.sum(np.where(grades == g - 1, slope[g] / chance, 0)) for g in range(1, n_grades)])
        gradient = np.concatenate([
            np.bincount(place, by_score[owner], minlength=len(used)) - penalty * w,
            [by_threshold.sum()],
            np.cumsum(by_threshold[::-1])[::-1][1:] * gaps,
        ]) / n
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        x = x + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = x[: len(used)]
    first, gaps = x[len(used)], np.exp(x[len(used) + 1 :])
    return GradeModel(weights, tuple(np.concatenate([[first], first + np.cumsum(gaps)]).tolist()))


def train_grades(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, most_rows: int = TRAINING_ROWS, id_column: str = "doc_id", text_column: str = "text") -> GradeModel | None:
    """Learn from the rated documents; ``ratings`` has the id and ``grade``, 0 to ``n_grades - 1``.

    At most ``most_rows`` ratings are used, so that the fit needs a bounded amount of memory.
    Ratings without an id, a grade or a document are skipped. Returns None if none is left.
    """
    rated = ratings.where(ratings[id_column].isNotNull() & F.col("grade").between(0, n_grades - 1))
    taken = rated.select(F.col(id_column).alias("rated"), F.col("grade").cast("int")).orderBy(F.xxhash64("rated"), "grade").limit(most_rows)
    both = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text")).join(F.broadcast(taken), F.col("id") == F.col("rated"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            ends, data = texts.utf8(batch.column("text"))
            row, place = features(data, ends)
            edges = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
            places = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(place[np.argsort(row, kind="stable")], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("grade"), places], ["id", "grade", "places"])

    id_type = docs.schema[id_column].dataType.simpleString()
    # Ids may be repeated in the documents: the bound holds for the rows that are fetched, too.
    found = both.select("id", "text", "grade").mapInArrow(read, f"id {id_type}, grade int, places array<int>").orderBy(F.xxhash64("id"), "grade").limit(most_rows).toArrow()
    if not found.num_rows:
        return None
    rows = [np.asarray(r, np.int64) for r in found["places"].to_pylist()]
    return fit_grades(rows, found["grade"].to_numpy().astype(np.int64), n_grades)


def _scorer(model: GradeModel, spark: SparkSession) -> Callable:
    """The sum of the weights of each text's features."""
    shared = spark.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        found = []
        for batch in texts.chunks([pa.RecordBatch.from_arrays([column], ["text"])], "text"):
            row, place = features(*reversed(texts.utf8(batch.column("text"))))
            found.append(np.bincount(row, shared.value[place], minlength=batch.num_rows))
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    # A filter on the score would otherwise read every text a second time.
    return score.asNondeterministic()


def grade_texts(docs: DataFrame, model: GradeModel | None, least_grade: int = 2, least_chance: float = 0.5, text_column: str = "text") -> DataFrame:
    """Return ``row`` (all columns), the ``expected_grade``, the ``chance`` of at least ``least_grade``, and ``keep``.

    ``keep`` says whether that chance reaches ``least_chance``. Without a model nothing can be
    judged: the numbers are null and every row is kept. A null or empty text has no features and is judged by the
    thresholds alone. Equal texts get equal grades; an empty table gives an empty one.
    """
    rows = packed(docs, text=docs[text_column].cast("string"))
    if model is None:
        nothing = F.lit(None).cast("double")
        return rows.select("row", nothing.alias("expected_grade"), nothing.alias("chance"), F.lit(True).alias("keep"))
    scored = rows.select("row", _scorer(model, docs.sparkSession)("text").alias("score"))
    chances = [model.chance(F.col("score"), g + 1) for g in range(len(model.thresholds))]
    graded = scored.select("row", sum(chances[1:], chances[0]).alias("expected_grade"), chances[least_grade - 1].alias("chance"))
    return graded.select("*", (F.col("chance") >= least_chance).alias("keep"))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Ratings from ``quality`` and ``toxic`` flags: 0 toxic, 1 poor, 2 good. Rows that lack a needed flag are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("toxic").isNotNull() & F.col("quality").isin(0, 1), F.col("quality") + 1)
    return labels.select("doc_id", grade.alias("grade")).where("grade is not null")
