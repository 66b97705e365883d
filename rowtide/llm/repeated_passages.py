"""Cut out every passage of a given length that also stands elsewhere in the corpus.

A suffix array of the whole corpus would need one sorted order over all texts. Here the
corpus is first dealt into small collections, such that equal passages always meet:

1. Every passage (a window of ``length`` bytes) has an anchor, the piece of ``GRAM`` bytes
   in it with the smallest hash. Equal passages have equal anchors at equal places.
   Neighbouring windows mostly share their anchor, and are carried as one string.
2. Strings whose anchor occurs only once in the corpus hold no repeat and are dropped.
   Equal strings are counted and kept once, so a group of copies costs one string.
3. The strings of a collection are aligned at their anchors and read column by column from
   the right. Each round inserts one symbol per string in front of the suffixes so far,
   which gives the next column of the collection's Burrows-Wheeler transform, and updates
   the length of the common prefix of neighbours in suffix order. A round needs only the
   round before it. Suffixes whose common prefix reaches ``length`` are repeats.

An anchor in a very common phrase may gather any number of strings. Such strings are cut
again into narrower ones, keyed by all bytes that their windows share, until a collection
is small; at a width of one window each collection is a single string. The tables between
the steps are Parquet files in the shared folder, written and read in sequence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import texts
from rowtide.llm.components import saved
from rowtide.session import broadcast_if_small, shared_root, work_dir

GRAM = 64

#: Different strings that one collection may hold before it is cut into narrower ones.
MOST_STRINGS = 500

#: Windows for each string after the first and the second cut.
NARROWER = (12, 1)

#: Bytes of strings that are read column by column at once.
BLOCK_BYTES = 4 << 20

_STRING = "s1 long, s2 long, key long, lead int, windows int, content binary"


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each position on."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: row, start in the row, windows, distance to the anchor, anchor hash."""
    gram, found = min(GRAM, length), []
    for low in range(0, len(data) - length + 1, texts.CHUNK_BYTES):
        high = min(low + texts.CHUNK_BYTES, len(data) - length + 1)
        hashes = texts.SpanHash(data[low : high + length - 1]).windows(gram)
        place = np.arange(len(hashes), dtype=np.uint64)
        anchor = (sliding_min((hashes & ~np.uint64(0x3FFFFF)) | place, length - gram + 1) & np.uint64(0x3FFFFF)).astype(np.int64)
        first, last = np.searchsorted(ends, [low, high], "right") - 1
        inner = ends[first + 1 : last + 1] - low
        starts = np.zeros(len(anchor), bool)
        starts[0] = True
        starts[1:] = anchor[1:] != anchor[:-1]
        starts[inner[inner < len(anchor)]] = True
        # The last windows before a row's end reach into the next row: they end the run before them.
        over = np.maximum(ends[first + 1 : last + 2] - length + 1, ends[first : last + 1]) - low
        starts[over[(over >= 0) & (over < len(anchor))]] = True
        at = np.flatnonzero(starts)
        row = np.searchsorted(ends, at + low, "right") - 1
        count = np.diff(np.append(at, len(anchor)))
        good = at + low + length <= ends[row + 1]
        at, row, count = at[good], row[good], count[good]
        found.append((row, at + low - ends[row], count, anchor[at] - at, hashes[anchor[at]].view(np.int64)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    return [texts.SpanHash(data, seed).spans(starts, ends).view(np.int64) for seed in (1, 2)]


def _marks(length: int) -> Callable:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            ends, data = texts.utf8(batch.column("text"))
            row, start, count, lead, key = anchored(data, ends, length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("tag").take(pa.array(row)), pa.array(key), pa.array(start << 32 | count << 16 | lead)],
                ["id", "tag", "key", "place"],
            )

    return mark


def _strings(length: int) -> Callable:
    """Cut the marked strings out of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text", texts.CHUNK_BYTES // 2):
            ends, data = texts.utf8(batch.column("text"))
            lists = batch.column("marks")
            marks = lists.flatten()
            row = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy())
            place = marks.field("place").to_numpy()
            start, windows, lead = place >> 32, place >> 16 & 0xFFFF, place & 0xFFFF
            begin = ends[row] + start
            stop = begin + windows + length - 1
            s1, s2 = _digests(data, begin, stop)
            raw = data.tobytes()
            content = pa.array([raw[a:b] for a, b in zip(begin.tolist(), stop.tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(row)), batch.column("tag").take(pa.array(row)), pa.array(start.astype(np.int32)),
                    pa.array(s1), pa.array(s2), marks.field("key"), pa.array(lead.astype(np.int32)), pa.array(windows.astype(np.int32)), content,
                ],
                ["id", "tag", "start", "s1", "s2", "key", "lead", "windows", "content"],
            )

    return cut


def _narrower(length: int, width: int) -> Callable:
    """Cut strings at multiples of ``width`` from the anchor; the key is the hash of what all windows of a piece share."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "content", texts.CHUNK_BYTES // (8 * width if width < 8 else 8)):
            ends, data = texts.utf8(batch.column("content"))
            windows, lead = batch.column("windows").to_numpy(), batch.column("lead").to_numpy()
            row = np.repeat(np.arange(batch.num_rows), windows)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            cell = (lead[row] - offset) // width
            first = np.ones(len(row), bool)
            first[1:] = (row[1:] != row[:-1]) | (cell[1:] != cell[:-1])
            at = np.flatnonzero(first)
            row, offset, cell, count = row[at], offset[at], cell[at], np.diff(np.append(at, len(row)))
            begin = ends[row] + offset
            stop = begin + count + length - 1
            s1, s2 = _digests(data, begin, stop)
            # A window ``cell * width + r`` bytes before the anchor covers the bytes from r = 0 to its end at r = width - 1.
            left = ends[row] + lead[row] - cell * width
            shared = texts.SpanHash(data).spans(np.clip(left, begin, stop), np.clip(left - width + 1 + length, begin, stop))
            key = texts.mixed(shared + cell.astype(np.uint64)).view(np.int64)
            raw = data.tobytes()
            content = pa.array([raw[a:b] for a, b in zip(begin.tolist(), stop.tolist(), strict=True)], pa.binary())
            whole = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("s1").take(whole), batch.column("s2").take(whole), pa.array(offset.astype(np.int32)), batch.column("copies").take(whole), pa.array(s1), pa.array(s2), pa.array(key), pa.array((lead[row] - offset).astype(np.int32)), pa.array(count.astype(np.int32)), content],
                ["of1", "of2", "offset", "copies", "s1", "s2", "key", "lead", "windows", "content"],
            )

    return cut


def repeats_in_block(contents: list[bytes], lead: np.ndarray, windows: np.ndarray, copies: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, first window and end of every run of windows that occur more than once among aligned strings."""
    n, most = len(contents), int(lead.max())
    left = most - lead
    sizes = windows + length - 1
    # 255 stands outside the strings; no UTF-8 text holds that byte.
    columns = np.full((int((left + sizes).max()), n), 255, np.uint8)
    flat = np.frombuffer(b"".join(contents), np.uint8)
    owner = np.repeat(np.arange(n), sizes)
    inside = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    columns[left[owner] + inside, owner] = flat
    repeated = np.zeros((int((left + windows).max()), n), bool)
    entering = np.argsort(left + sizes, kind="stable")[::-1]
    enter_at = (left + sizes)[entering] - 1
    order, common, entered = np.zeros(0, np.int64), np.zeros(0, np.int16), 0
    for column in range(len(columns) - 1, -1, -1):
        # New strings have an empty suffix, which sorts before all others.
        until = int(np.searchsorted(-enter_at, -column, "right"))
        if until > entered:
            order = np.concatenate([entering[entered:until], order])
            common = np.concatenate([np.zeros(until - entered, np.int16), common])
            entered = until
        symbols = columns[column, order]
        turn = np.argsort(symbols, kind="stable")
        # The common prefix with the neighbour is the shortest one on the way to it in the last round, plus this symbol.
        way = np.stack([turn[:-1] + 1, turn[1:] + 1], axis=1).ravel()
        shortest = np.minimum.reduceat(np.append(common, 0), way)[::2] if len(way) else common[:0]
        same = symbols[turn[1:]] == symbols[turn[:-1]]
        order = order[turn]
        common = np.concatenate([[0], np.where(same, np.minimum(shortest + 1, length), 0)]).astype(np.int16)
        if column < len(repeated):
            long = common >= length
            repeated[column, order] = long | np.append(long[1:], False)
    window = np.arange(len(repeated))[:, None]
    repeated |= copies > 1
    repeated &= (window >= left) & (window < left + windows)
    padded = np.zeros((len(repeated) + 2, n), np.int8)
    padded[1:-1] = repeated
    step = np.diff(padded, axis=0).T
    string, begin = np.nonzero(step == 1)
    _, end = np.nonzero(step == -1)
    return string, begin - left[string], end - left[string]


def _repeats(length: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def settled(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            if rows.num_rows:
                lead, windows, copies = (rows[k].to_numpy().astype(np.int64) for k in ("lead", "windows", "copies"))
                string, begin, end = repeats_in_block(rows["content"].to_pylist(), lead, windows, copies, length)
                rows = rows.select(["s1", "s2"]).take(pa.array(string)).combine_chunks()
                columns = [rows["s1"], rows["s2"], pa.chunked_array([begin.astype(np.int32)]), pa.chunked_array([end.astype(np.int32)])]
                yield from pa.table(columns, ["s1", "s2", "begin", "end"]).to_batches()

        held: pa.Table | None = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = rows if held is None else pa.concat_tables([held, rows])
            while held.num_rows and held["content"].nbytes > BLOCK_BYTES:
                # A block ends between two keys: rows come in the order of their keys, which hold few strings each.
                keys = held["key"].to_numpy()
                target = max(1, held.num_rows * BLOCK_BYTES // held["content"].nbytes)
                edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
                edges = edges[edges >= target]
                if not len(edges):
                    break
                yield from settled(held.slice(0, int(edges[0])))
                held = held.slice(int(edges[0]))
        if held is not None:
            yield from settled(held)

    return find


def _repeated_windows(strings: DataFrame, length: int, path: str, widths: tuple[int, ...] = NARROWER) -> DataFrame:
    """Runs ``begin`` to ``end`` of repeated windows in each different string; ``strings`` has ``copies`` of it."""
    spark, at = strings.sparkSession, f"{path}/distinct-{len(widths)}"
    rest = [F.first(c).alias(c) for c in ("key", "lead", "windows", "content")]
    strings.groupBy("s1", "s2").agg(F.sum("copies").alias("copies"), *rest).write.parquet(at, compression="zstd")
    different = spark.read.parquet(at)
    crowded = different.groupBy("key").count().where(F.col("count") > MOST_STRINGS).select("key").checkpoint()
    narrow = bool(widths) and not crowded.isEmpty()
    crowded = broadcast_if_small(crowded)
    small = different.join(crowded, "key", "left_anti") if narrow else different
    # Dealt by a hash of the key: Spark leaves out a repartition by the very key of the join before it, and may
    # then read that join's partitions in parts, which would tear equal passages apart.
    found = small.repartition(F.xxhash64("key")).sortWithinPartitions("key").mapInArrow(_repeats(length), "s1 long, s2 long, begin int, end int")
    if not narrow:
        return found
    pieces = different.join(crowded, "key", "left_semi").mapInArrow(_narrower(length, widths[0]), f"of1 long, of2 long, offset int, copies long, {_STRING}")
    pieces.write.parquet(f"{path}/width-{widths[0]}", compression="zstd")
    pieces = spark.read.parquet(f"{path}/width-{widths[0]}")
    inner = _repeated_windows(pieces, length, path, widths[1:])
    back = inner.join(pieces.select("s1", "s2", "of1", "of2", "offset"), ["s1", "s2"])
    return found.union(back.select("of1", "of2", F.col("begin") + F.col("offset"), F.col("end") + F.col("offset")))


def _cut_texts(whole_letters: bool) -> Callable:
    def cut_runs(raw: bytes, runs: list[dict]) -> tuple[list[bytes], int, int]:
        """The parts of ``raw`` outside all runs, the number of bytes inside, and of separate stretches."""
        parts, last, cut, count = [], 0, 0, 0
        for run in sorted((r["begin"], r["end"]) for r in runs):
            if run[0] > last or not count:
                count += 1
                parts.append(raw[last : run[0]])
                cut += run[1] - run[0]
                last = run[1]
            elif run[1] > last:
                cut += run[1] - last
                last = run[1]
        return [*parts, raw[last:]], cut, count

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, "text"):
            ends, data = texts.utf8(batch.column("text"))
            removed, spans, kept = [], [], []
            for i, runs in enumerate(batch.column("runs").to_pylist()):
                parts, cut, count = cut_runs(data[ends[i] : ends[i + 1]].tobytes(), runs or [])
                removed.append(cut)
                spans.append(count)
                kept.append(b"".join(p.decode("utf-8", "ignore").encode() for p in parts) if whole_letters and cut else b"".join(parts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array(ends[1:] - ends[:-1], pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(spans, pa.int64()),
                    pa.array(kept, pa.binary()),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                ],
                ["row", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    return cut_all


def cut_repeated_passages(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text", whole_letters: bool = False) -> DataFrame:
    """Return ``row`` (the document's columns but the text), ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and ``kept_sha256``.

    Every byte goes that a ``length``-byte string covers which also starts anywhere else, in
    the same document or in another. All occurrences go, the first included; strings are
    judged on the input, not on what is left. ``kept`` holds the remaining bytes, ``n_spans``
    the number of removed stretches. A stretch may begin or end inside a letter of several
    bytes; with ``whole_letters`` what is left of such a letter goes, too, so that ``kept`` is text.

    Texts are compared as UTF-8 bytes; a null or empty text has no bytes and loses none. Rows
    with equal texts lose all of them, from ``length`` bytes on, also if they share an id or
    have none. An empty table gives an empty one. Other columns pass through in ``row``,
    whatever their names.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "repeated-passages")
    shared_root(spark)
    text = docs[text_column].cast("string")
    # Rows are told apart by their id and a hash of their text, as ids may be missing or repeated.
    whose = {"id": F.coalesce(docs[id_column].try_cast("long"), F.xxhash64(docs[id_column].cast("string"), text)), "tag": F.hash(text)}
    bodies = docs.select(*[c.alias(k) for k, c in whose.items()], text.alias("text"))
    marks = bodies.mapInArrow(_marks(length), "id long, tag int, key long, place long")
    # Written first: Spark splits a frequent key of the marks only if the other side is no aggregate of its own stage.
    shared = saved(marks.groupBy("key").count().where("count > 1").select("key"), f"{path}/shared")
    listed = marks.join(shared, "key").groupBy("id", "tag").agg(F.collect_list(F.struct("place", "key")).alias("marks"))
    cut = bodies.join(listed, ["id", "tag"]).mapInArrow(_strings(length), f"id long, tag int, start int, {_STRING}")
    cut.write.parquet(f"{path}/strings", compression="zstd")
    strings = spark.read.parquet(f"{path}/strings")
    repeated = _repeated_windows(strings.withColumn("copies", F.lit(1).cast("long")), length, path)
    runs = repeated.join(strings.select("id", "tag", "start", "s1", "s2"), ["s1", "s2"])
    runs = runs.select("id", "tag", (F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end") + F.lit(length - 1)).alias("end"))
    runs = runs.groupBy("id", "tag").agg(F.collect_list(F.struct("begin", "end")).alias("runs"))
    others = [docs[f"`{c}`"] for c in docs.columns if c != text_column]
    rows = docs.select(F.struct(*others).alias("row"), text.alias("text"), *[c.alias(k) for k, c in whose.items()])
    joined = rows.join(runs, ["id", "tag"], "left").select("row", "text", "runs")
    row_type = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_cut_texts(whole_letters), f"row {row_type}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def without_repeated_passages(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with what ``cut_repeated_passages`` leaves of each text; a null text stays null."""
    cut = cut_repeated_passages(docs, length, id_column, text_column, whole_letters=True)
    # Only a text without bytes can have been null.
    emptied = cut.withColumn("text", F.when(F.col("n_bytes") > 0, F.col("kept").cast("string")))
    return emptied.select(*[F.col("text").alias(c) if c == text_column else F.col(f"row.`{c}`") for c in docs.columns])
