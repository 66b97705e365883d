"""Score how usual the wording of each document is: stupid backoff over counts of words and runs of words.

A word scores the count of the run of ``order`` words that it ends by the count of that run without
it. Where the counted texts lack the run, a run one word shorter decides, times a penalty, and so on
down to the word's share of all words. A document's score is the sum of the logarithms.

The sum is taken so that every n-gram has one value, whatever stands around it. One join of
n-grams to values then does for all steps of backoff:

* ``score_against`` scores any texts by the counts of others. The value of an n-gram is what a
  word gains if that n-gram is known, over the score that the next shorter one gives.
* ``score_fluency`` scores texts by their own counts. They hold every n-gram that is asked for, so
  the gains add up to the logarithm of each longest run's count, less that of its beginning. An
  n-gram that occurs once adds log 1 = 0 and needs no row. The scores are the same.

1. Each block of text is exploded into n-grams, which are counted and dealt by their hash.
   The sums are the count table.
2. The texts are exploded again, dealt by the same hash, joined to the values and summed for
   each document. The most frequent n-grams are a short list that every task has, so no
   frequent word gathers its documents in one place.

N-grams travel as arrays, some thousand to a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm import texts
from rowtide.llm.components import saved
from rowtide.session import shared_root, work_dir

#: Bytes of text whose n-grams one task handles at a time in each later step.
PART_BYTES = 16 << 20

#: Words that are counted together before they leave a task.
BLOCK_WORDS = 1_500_000

#: N-grams whose counts every task has in memory: the most frequent ones.
FREQUENT = 1_000_000

#: Tasks of one step at most; each handles its parts one after another.
MOST_TASKS = 20_000


def runs(data: np.ndarray, ends: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length up to ``order``: the row, hash and own-count weight of every run of so many words.

    Hashes of words are odd, those of longer runs even. The weight is how often the logarithm of the
    run's count goes into the score of its row if every run is known: once for the word that it ends
    and, as the beginning of a longer run, once less for the word that follows.
    """
    starts, stops, row = texts.words(data, ends)
    word = texts.SpanHash(texts.lowered(data)).spans(starts, stops) | np.uint64(1)
    place = np.arange(len(row)) - np.searchsorted(row, row)
    followed = np.append(place[1:] > 0, False)[: len(row)]
    run = word
    for length in range(1, order + 1):
        if length > 1:
            run = np.append(np.uint64(0), texts.mixed(texts.mixed(run[:-1]) + word[1:]) & ~np.uint64(1))[: len(row)]
        ended = (place == length - 1) | (length == order)
        begun = followed & (np.minimum(place + 1, order - 1) == length)
        full = place >= length - 1
        yield row[full], run[full], (ended.astype(np.int8) - begun)[full]


def ngrams(data: np.ndarray, ends: np.ndarray, order: int) -> list[np.ndarray]:
    """Row, hash and weight of the runs of all lengths, see ``runs``."""
    return [np.concatenate(c) for c in zip(*runs(data, ends, order), strict=True)]


def _part(gram: np.ndarray, parts: int) -> np.ndarray:
    """The part of each n-gram; it rises with the hash."""
    return ((gram >> np.uint64(40)) * np.uint64(parts)) >> np.uint64(24)


def _dealt(gram: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the n-grams by part, and where each part begins."""
    part = _part(gram, parts)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _summed(gram: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams in the order of their hashes, and how often each occurs; without ``times`` each row counts once."""
    order = np.argsort(gram)
    gram = gram[order]
    edges = np.flatnonzero(np.append(True, gram[1:] != gram[:-1])) if len(gram) else np.zeros(0, np.int64)
    if times is None:
        return gram[edges], np.diff(np.append(edges, len(gram)))
    return gram[edges], np.add.reduceat(times[order].astype(np.int64), edges) if len(edges) else times[:0].astype(np.int64)


def _joined(held: list[tuple]) -> list[np.ndarray]:
    """The columns of all pieces. The pieces are let go, as they take as much memory again."""
    columns = list(zip(*held, strict=True))
    held.clear()
    columns.reverse()
    return [np.concatenate(columns.pop()) for _ in range(len(columns))]


def _count_blocks(parts: int, order: int) -> Callable:
    """Different n-grams of each block of texts, with their counts, one row for each part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(held: list[tuple]) -> pa.RecordBatch:
            gram, times = _summed(*_joined(held))
            edges = np.searchsorted(_part(gram, parts), np.arange(parts + 1))
            full = np.flatnonzero(np.diff(edges))
            columns = [[c[edges[p] : edges[p + 1]].tobytes() for p in full] for c in (gram, times.astype(np.uint32))]
            return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *(pa.array(c, pa.binary()) for c in columns)], ["part", "grams", "times"])

        held, words = [], 0
        for batch in batches:
            for piece in texts.chunks([batch], "text"):
                ends, data = texts.utf8(piece.column("text"))
                held.append(tuple(ngrams(data, ends, order)[1:2]))
                words += len(held[-1][0]) // order
                if words >= BLOCK_WORDS:
                    yield block(held)
                    words = 0
        if held:
            yield block(held)

    return count


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of every word, and of every longer run whose logarithm is not 0."""

    def table(held: list[tuple]) -> pa.RecordBatch:
        gram, times = _summed(*_joined(held))
        kept = (gram & np.uint64(1) == 1) | (times > 1)
        return pa.RecordBatch.from_arrays([pa.array(c[kept].view(np.int64)) for c in (gram, times)], ["gram", "times"])

    part, held = None, []
    for batch in batches:
        for i, at in enumerate(batch.column("part").to_pylist()):
            if at != part and held:
                yield table(held)
            part = at
            held.append(tuple(np.frombuffer(batch.column(c)[i].as_py(), kind) for c, kind in (("grams", np.uint64), ("times", np.uint32))))
    if held:
        yield table(held)


def _look_up(parts: int, order: int, own: bool, frequent) -> Callable:
    """For each document the sum over its frequent n-grams; the others go to the parts that know them.

    With ``own`` counts n-grams have the weights of ``runs``; otherwise each goes in once.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, values = frequent.value
        first_block = TaskContext.get().partitionId() << 32
        for block, batch in enumerate(texts.chunks(batches, "text"), first_block):
            ends, data = texts.utf8(batch.column("text"))
            row, gram, weight = ngrams(data, ends, order)
            weight = weight if own else np.ones_like(weight)
            words = np.bincount(row[gram & np.uint64(1) == 1], minlength=batch.num_rows)
            row, gram, weight = (c[weight != 0] for c in (row, gram, weight))
            at = np.minimum(np.searchsorted(grams, gram), max(0, len(grams) - 1))
            known = grams[at] == gram if len(grams) else np.zeros(len(gram), bool)
            value = np.where(known, values[at] if len(grams) else 0.0, 0.0) * weight
            key = batch.column("key").to_numpy()
            sums = np.bincount(row, value, minlength=batch.num_rows).astype(np.float64)
            row, gram, weight = row[~known], gram[~known], weight[~known]
            by_part, edges = _dealt(gram, parts)
            full = np.flatnonzero(np.diff(edges))
            keys, asked, weights = key[row[by_part]], gram[by_part], weight[by_part]
            cut = lambda c: [c[edges[p] : edges[p + 1]].tobytes() for p in full]
            # What is settled here rides along in one of the parts.
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(full) + 1, block)),
                    pa.array(np.append(full, int(key[0]) % parts).astype(np.int32)),
                    pa.array([*cut(keys), key.tobytes()], pa.binary()),
                    pa.array([*cut(asked), None], pa.binary()),
                    pa.array([*cut(weights), None], pa.binary()),
                    pa.array([*[None] * len(full), sums.tobytes()], pa.binary()),
                    pa.array([*[None] * len(full), words.tobytes()], pa.binary()),
                ],
                ["block", "part", "keys", "grams", "weights", "sums", "words"],
            )

    return look


def _join_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values of a part come first, in the order of their n-grams, then what documents ask of it."""

    def row(block: int, keys: bytes, sums: bytes, words: bytes | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([c], pa.binary()) for c in (keys, sums, words))], ["block", "keys", "sums", "words"])

    part, held, grams, values = None, [], None, None
    for batch in batches:
        parts, value = batch.column("part").to_numpy(), batch.column("value")
        edges = [0, *(np.flatnonzero(parts[1:] != parts[:-1]) + 1), batch.num_rows]
        for first, last in zip(edges[:-1], edges[1:], strict=True):
            if parts[first] != part:
                part, held, grams = parts[first], [], None
            base = last - first - value.slice(first, last - first).null_count
            if base:
                held.append((batch.column("gram").slice(first, base).to_numpy(), value.slice(first, base).to_numpy()))
            if base == last - first:
                continue
            if grams is None:
                grams, values = (np.concatenate(x) for x in zip((np.zeros(0, np.int64), np.zeros(0)), *held, strict=True))
            asked = batch.slice(first + base, last - first - base).select(["block", "keys", "grams", "weights", "sums", "words"]).to_pylist()
            for own in asked:
                if own["grams"] is None:
                    yield row(own["block"], own["keys"], own["sums"], own["words"])
                elif len(grams):
                    keys, gram = np.frombuffer(own["keys"], np.int64), np.frombuffer(own["grams"], np.int64)
                    at = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
                    found = np.flatnonzero(grams[at] == gram)
                    whose, place = np.unique(keys[found], return_inverse=True)
                    sums = np.bincount(place, values[at[found]] * np.frombuffer(own["weights"], np.int8)[found], minlength=len(whose)).astype(np.float64)
                    yield row(own["block"], whose.tobytes(), sums.tobytes(), None)


def _add_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what all parts have found for the documents of a block, which held one chunk of texts."""

    def documents(held: list[tuple]) -> pa.RecordBatch:
        keys, sums, words, settled = _joined(held)
        whose, place = np.unique(keys, return_inverse=True)
        added = [np.bincount(place, c, minlength=len(whose)) for c in (sums, words, settled)]
        return pa.RecordBatch.from_arrays([pa.array(whose), pa.array(added[0]), *(pa.array(c.astype(np.int64)) for c in added[1:])], ["key", "score", "words", "copies"])

    block, held = None, []
    for batch in batches:
        for own in batch.to_pylist():
            if own["block"] != block and held:
                yield documents(held)
            block, keys = own["block"], np.frombuffer(own["keys"], np.int64)
            words = np.zeros(len(keys), np.int64) if own["words"] is None else np.frombuffer(own["words"], np.int64)
            held.append((keys, np.frombuffer(own["sums"], np.float64), words, np.full(len(keys), own["words"] is not None, np.int64)))
    if held:
        yield documents(held)


def _keyed(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """``id``, ``key`` and ``text`` of each row, and the number of parts that n-grams of so much text are dealt to."""
    text = docs[text_column].cast("string")
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[id_column].cast("string"), text).alias("key"), text.alias("text"))
    return rows, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) or 1


def _by_part(df: DataFrame, parts: int) -> DataFrame:
    """Each part in one task, and the parts spread evenly over tasks, whose number grows with them."""
    tasks = min(parts, MOST_TASKS)
    return df.repartitionById(tasks, F.col("part") % tasks)


def _sums(rows: DataFrame, table: DataFrame, parts: int, order: int, own: bool) -> DataFrame:
    """``id``, ``n_words`` and ``score``, the sum of the values that ``table`` (``gram``, ``times``, ``value``) gives the n-grams of each row."""
    top = table.orderBy(F.desc("times"), "gram").limit(FREQUENT).select("gram", "value").toArrow()
    order_of = np.argsort(grams := top["gram"].to_numpy().view(np.uint64))
    frequent = rows.sparkSession.sparkContext.broadcast((grams[order_of], top["value"].to_numpy()[order_of]))
    asked = rows.select("key", "text").mapInArrow(
        _look_up(parts, order, own, frequent), "block long, part int, keys binary, grams binary, weights binary, sums binary, words binary")
    part = F.shiftright(F.shiftrightunsigned("gram", 40) * F.lit(parts), 24).cast("int")
    values = table.where("value != 0").select(part.alias("part"), "gram", "value")
    both = _by_part(values.unionByName(asked, allowMissingColumns=True), parts).sortWithinPartitions("part", F.col("gram").asc_nulls_last())
    found = both.mapInArrow(_join_values, "block long, keys binary, sums binary, words binary")
    sums = found.repartition("block").sortWithinPartitions("block").mapInArrow(_add_sums, "key long, score double, words long, copies long")
    scores = sums.groupBy("key").agg(F.sum("score").alias("score"), F.sum("words").alias("words"), F.sum("copies").alias("copies"))
    # Equal rows share a key, under which each of them has added the same.
    return rows.select("id", "key").join(scores, "key").select(
        "id", (F.col("words") / F.col("copies")).cast("long").alias("n_words"), (F.col("score") / F.col("copies")).alias("score"))


def _result(sums: DataFrame, id_column: str, constant: Column) -> DataFrame:
    scored = sums.withColumn("log_score", F.when(F.col("n_words") > 0, F.col("score") + constant).otherwise(0.0))
    mean = F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))
    return scored.select(F.col("id").alias(id_column), "n_words", "log_score", mean.alias("mean_log_score"))


def score_fluency(docs: DataFrame, order: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return the id, ``n_words``, ``log_score`` (sum of natural logarithms) and ``mean_log_score`` (for each word).

    Words are what white space separates, in small ASCII letters. The counts cover all of ``docs``,
    so no word has to back off. The first word of a text scores its share of all words, the next
    ones by the runs that the text has room for. A null or empty text has no words, a score of 0
    and a null mean. Equal rows count as often as they occur and get equal scores; an empty table
    gives an empty one; other columns are ignored.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "fluency")
    shared_root(spark)
    rows, parts = _keyed(docs, id_column, text_column)
    blocks = rows.select("text").mapInArrow(_count_blocks(parts, order), "part int, grams binary, times binary")
    added = _by_part(blocks, parts).sortWithinPartitions("part").mapInArrow(_add_counts, "gram long, times long")
    counts = saved(added, f"{path}/counts")
    total = float(counts.where("gram & 1 = 1").agg(F.sum("times")).first()[0] or 1)
    sums = _sums(rows, counts.withColumn("value", F.log("times")), parts, order, own=True)
    # Only a word that follows nothing is scored by its share of all words.
    shares = F.col("n_words") if order == 1 else F.lit(1)
    return _result(sums, id_column, -shares * F.log(F.lit(total)))


def _count_runs(order: int) -> Callable:
    """Different runs of words in each block of texts, with their counts and the hashes of what is left without the last or first word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts.chunks(batches, "text"):
            ends, data = texts.utf8(piece.column("text"))
            shorter = None
            for length, (row, run, _) in enumerate(runs(data, ends, order), 1):
                head = tail = np.zeros(len(run), np.uint64)
                if shorter is not None:
                    # A text has one run fewer of each further word; its last one begins none, its first one ends none.
                    same = shorter[0][1:] == shorter[0][:-1]
                    head, tail = shorter[1][:-1][same], shorter[1][1:][same]
                shorter = row, run
                gram, first, times = np.unique(run, return_index=True, return_counts=True)
                columns = [gram.view(np.int64), np.full(len(gram), length, np.int32), head[first].view(np.int64), tail[first].view(np.int64), times]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["gram", "length", "head", "tail", "times"])

    return count


def count_ngrams(corpus: DataFrame, order: int = 3, text_column: str = "text") -> DataFrame:
    """Count all runs of up to ``order`` words: ``gram`` (a hash), ``length``, ``head``, ``tail`` and ``times``.

    ``head`` and ``tail`` are the hashes of the run without its last and without its first word, 0 for a word.
    The table is written to the shared folder. Null and empty texts have no runs.
    """
    shared_root(corpus.sparkSession)
    text = corpus.select(corpus[text_column].cast("string").alias("text"))
    blocks = text.mapInArrow(_count_runs(order), "gram long, length int, head long, tail long, times long")
    counts = blocks.groupBy("gram").agg(*[F.max(c).alias(c) for c in ("length", "head", "tail")], F.sum("times").alias("times"))
    return saved(counts, f"{work_dir(corpus.sparkSession, 'ngrams')}/counts")


def score_against(docs: DataFrame, counts: DataFrame, penalty: float = 0.4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score ``docs`` by the ``counts`` that ``count_ngrams`` took of any corpus; columns as in ``score_fluency``.

    Each step down to a shorter run multiplies a word's score by ``penalty``. A word that the corpus
    lacks scores as if it occurred there once. Null, empty and repeated rows are treated as in ``score_fluency``.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "backoff")
    known = counts.agg(F.max("length"), F.sum(F.when(F.col("length") == 1, F.col("times")))).first()
    order, total = known[0] or 1, float(known[1] or 1)
    heads = counts.select(F.col("gram").alias("head"), F.col("times").alias("whole"))
    share = F.log("times") - F.log(F.coalesce("whole", F.lit(total)))
    shares = saved(counts.join(heads, "head", "left").select("gram", "length", "tail", "times", share.alias("share")), f"{path}/shares")
    tails = shares.select(F.col("gram").alias("tail"), F.col("share").alias("fallback"))
    gain = F.when(F.col("length") == 1, F.log("times")).otherwise(F.col("share") - F.col("fallback") - F.log(F.lit(penalty)))
    table = saved(shares.join(tails, "tail", "left").select("gram", "times", gain.alias("value")), f"{path}/gains")
    rows, parts = _keyed(docs, id_column, text_column)
    # Without any known run, a word has stepped down once for each word before it that a run could hold.
    short = F.least(F.col("n_words"), F.lit(order))
    steps = short * (short - 1) / 2 + (F.col("n_words") - short) * (order - 1)
    return _result(_sums(rows, table, parts, order, own=False), id_column, steps * F.log(F.lit(penalty)) - F.col("n_words") * F.log(F.lit(total)))
