"""Find groups of documents that share most of their five-word shingles.

Every document gets a weighted signature by dart throwing. A shingle that occurs n times
owns a region n units wide. Hashed darts fall into the regions at a fixed density, each
with a rank and a coordinate; a coordinate keeps its earliest dart. Two documents agree
at a coordinate with the probability of their weighted Jaccard similarity. The number of
darts depends on the number of coordinates, not on the length of the text.

Documents that agree in all rows of a band meet in a bucket. A bucket is not expanded
into pairs: all its members are compared with one of them, and then only those that still
belong to different groups are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm import texts
from rowtide.llm.components import components, saved
from rowtide.llm.texts import packed
from rowtide.session import shared_root, work_dir

BANDS, ROWS = 28, 5
SHINGLE_WORDS = 5

#: 1,024 bits, each the parity of the number of regions that fall on it. Every bit in which two texts
#: differ stands for a region that only one of them has, so a count of bits rules out most pairs.
PARITY = tuple(f"parity_{i}" for i in range(16))

#: Members of a bucket that are compared with all others in each pass; in the last pass every one is.
LEADS = (1, 32, 1 << 30)

#: Rank up to which the first darts are thrown; each later throw doubles it.
_FIRST_RANK = 2.0**-8


def shingles(data: np.ndarray, ends: np.ndarray, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of every run of ``length`` words, and the number of words of each row.

    ASCII case and the kind of white space make no difference. A row with fewer words has
    one shingle of all of them.
    """
    starts, stops, row = texts.words(data, ends)
    word = texts.SpanHash(texts.lowered(data)).spans(starts, stops)
    first = np.ones(len(row), bool)
    first[1:] = row[1:] != row[:-1]
    whole = np.zeros(len(row), bool)
    mixed = np.zeros(len(row), np.uint64)
    for k in range(length):
        same = row[k:] == row[: len(row) - k]
        mixed[: len(same)] = (mixed[: len(same)] + np.where(same, word[k:], np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
        if k == length - 1:
            whole[: len(same)] = same
    kept = first | whole
    return texts.mixed(mixed[kept]), row[kept], np.bincount(row, minlength=len(ends) - 1)


def counted(shingle: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Hashes of unit regions: the n-th occurrence of a shingle in its row is a region of its own."""
    order = np.lexsort((shingle, row))
    s, r = shingle[order], row[order]
    new = np.ones(len(s), bool)
    new[1:] = (s[1:] != s[:-1]) | (r[1:] != r[:-1])
    begins = np.flatnonzero(new)
    nth = np.arange(len(s)) - np.repeat(begins, np.diff(np.append(begins, len(s))))
    out = np.empty_like(shingle)
    out[order] = np.where(nth > 0, texts.mixed(s + nth.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), s)
    return out


@lru_cache(maxsize=64)
def _steps(mean: float) -> np.ndarray:
    """The Poisson distribution function at 0, 1, 2 ..."""
    k = np.arange(1, int(mean + 12 * mean**0.5 + 30))
    return np.cumsum(np.exp(np.concatenate([[0.0], np.cumsum(np.log(mean / k))]) - mean))


def signatures(regions: np.ndarray, row: np.ndarray, rows: int, size: int) -> np.ndarray:
    """For each row ``size`` hashes, each of the earliest dart of one coordinate; 0 for rows without regions."""
    best = np.full(rows * size, np.iinfo(np.uint64).max, np.uint64)
    open_rows = np.bincount(row, minlength=rows) > 0
    low, high, throw = 0.0, _FIRST_RANK, 0
    while open_rows.any():
        inside = open_rows[row]
        regions, row = regions[inside], row[inside]
        mean = size * (high - low)
        seed = texts.mixed(regions + np.uint64((throw + 1) * 0xA0761D6478BD642F & 0xFFFFFFFFFFFFFFFF))
        darts = np.searchsorted(_steps(mean), (seed >> np.uint64(11)) * 2.0**-53, "right")
        owner = np.repeat(np.arange(len(row)), darts)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = texts.mixed(seed[owner] ^ texts.mixed(nth.astype(np.uint64) + np.uint64(1)))
        coordinate = ((dart & np.uint64(0xFFFF)) * np.uint64(size)) >> np.uint64(16)
        # Ranks of later throws are larger: the throw stands in the highest bits, the rank in those below.
        found = (np.uint64(throw) << np.uint64(58)) | (dart >> np.uint64(6))
        np.minimum.at(best, row[owner] * size + coordinate.astype(np.int64), found)
        open_rows &= (best.reshape(rows, size) == np.iinfo(np.uint64).max).any(axis=1)
        low, high, throw = high, high * 2, throw + 1
    best[best == np.iinfo(np.uint64).max] = 0
    return best.reshape(rows, size)


def parities(regions: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """For each row the parity of the regions that fall on each bit."""
    bits = np.zeros(rows * len(PARITY), np.uint64)
    place = (regions >> np.uint64(6)) % np.uint64(len(PARITY))
    np.bitwise_xor.at(bits, row * len(PARITY) + place.astype(np.int64), np.uint64(1) << (regions & np.uint64(63)))
    return bits.view(np.int64).reshape(rows, len(PARITY))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches, "text"):
        ends, data = texts.utf8(batch.column("text"))
        n = batch.num_rows
        shingle, row, words = shingles(data, ends)
        signature = signatures(counted(shingle, row), row, n, BANDS * ROWS)
        bands = np.zeros((n, BANDS), np.uint64)
        for k in range(ROWS):
            bands = texts.mixed(bands * np.uint64(31) + signature[:, k::ROWS] + np.arange(BANDS, dtype=np.uint64))
        whole = np.zeros((2, n), np.uint64)
        starts, stops, of = texts.words(data, ends)
        place = (np.arange(len(of)) - np.searchsorted(of, of)).astype(np.uint64)
        small = texts.lowered(data)
        for k in range(2):
            np.add.at(whole[k], of, texts.mixed(texts.SpanHash(small, k + 1).spans(starts, stops) + texts.mixed(place + np.uint64(k + 1))))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()), pa.array(bands.view(np.int64).ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(whole[0].view(np.int64)), pa.array(whole[1].view(np.int64)), pa.array(words, pa.int64()), lists],
            ["id", "text_1", "text_2", "words", "bands"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's unit regions as sorted 32-bit hashes: their overlap is that of the weighted shingles."""
    for batch in texts.chunks(batches, "text"):
        ends, data = texts.utf8(batch.column("text"))
        shingle, row, _ = shingles(data, ends)
        regions = counted(shingle, row)
        short = (row.astype(np.uint64) << np.uint64(32)) | (regions >> np.uint64(32))
        short.sort()
        edges = np.searchsorted(short, np.arange(batch.num_rows + 1, dtype=np.uint64) << np.uint64(32))
        values = short.astype(np.uint32)
        sets = [values[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        parity = parities(regions, row, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary()), *map(pa.array, parity.T.copy())], ["id", "regions", *PARITY])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for x, y in zip(batch.column("regions_a"), batch.column("regions_b"), strict=True):
            x, y = np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            common = min(int((both[1:] == both[:-1]).sum()), len(x), len(y))
            found.append(common / max(1, len(both) - common))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def similar(pairs: DataFrame, sets: DataFrame, threshold: float, id_type: str) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose weighted Jaccard similarity reaches the threshold."""
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("regions").alias("regions_a")), "a")
    full = left.join(sets.select(F.col("id").alias("b"), F.col("regions").alias("regions_b")), "b")
    compared = full.select("a", "b", "regions_a", "regions_b").mapInArrow(_overlap, f"a {id_type}, b {id_type}, similarity double")
    return compared.where(F.col("similarity") >= threshold).select("a", "b")


def near_duplicate_groups(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return one row for each document: its id, ``group_id`` (the smallest id of its group) and ``n_links``.

    Two documents are linked when the weighted Jaccard similarity of their five-word shingles
    is at least ``threshold``; a group is what links connect. ``n_links`` counts the distinct
    texts that were compared with the document's text and found similar, and is 0 for a text
    without a near copy. A pair at a similarity of 0.8 meets in no bucket with a probability
    of 2e-5, and less above.

    Texts that differ only in ASCII case or white space count as equal. A null or empty text, or
    one of white space only, is no copy of anything; neither is a row without an id, which gets
    a null group. Rows that repeat an id repeat its row once. An empty table gives an empty one.
    Other columns are ignored, whatever their names.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_column].dataType.simpleString()
    shared_root(spark)
    texts_of = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    path = work_dir(spark, "near-duplicates")
    texts_of.mapInArrow(_sketch, f"id {id_type}, text_1 long, text_2 long, words long, bands array<long>").write.parquet(f"{path}/sketch")
    sketch = spark.read.parquet(f"{path}/sketch")
    firsts = sketch.where("words > 0").groupBy("text_1", "text_2").agg(F.min("id").alias("first"), F.count("*").alias("copies"))

    # One member for each distinct text; buckets with a single one link nothing.
    members = sketch.join(firsts.select(F.col("first").alias("id")).distinct(), "id").select("id", F.posexplode("bands").alias("band", "bucket"))
    members = members.select("id", F.xxhash64("band", "bucket").alias("bucket")).distinct()
    # Spark splits a crowded bucket of the members only if the other side of the join is no aggregate of its own stage.
    crowded = saved(members.groupBy("bucket").count().where("count > 1").select("bucket"), f"{path}/crowded")
    members = saved(members.join(crowded, "bucket"), f"{path}/members")
    wanted = texts_of.join(members.select("id").distinct(), "id", "left_semi")
    schema = f"id {id_type}, regions binary, " + ", ".join(f"{p} long" for p in PARITY)
    sets = saved(wanted.mapInArrow(_shingle_sets, schema).dropDuplicates(["id"]), f"{path}/sets")
    waiting = saved(members.join(sets.select("id", (F.octet_length("regions") / 4).alias("size"), *PARITY), "id").withColumn("root", F.col("id")), f"{path}/waiting")

    links, seen, roots = None, None, None
    apart = sum((F.bit_count(F.col(p).bitwiseXOR(F.col(f"lead_{p}"))) for p in PARITY), F.lit(0))
    # At the threshold, so large a share of the regions of both texts is in one of them only.
    alike = apart <= F.lit((1 - threshold) / (1 + threshold)) * (F.col("size") + F.col("lead_size")) + F.lit(1e-9)
    alike &= F.least("size", "lead_size") >= F.lit(threshold - 1e-9) * F.greatest("size", "lead_size")
    for turn, leads in enumerate(LEADS):
        # Some members of each bucket are compared with all others of it that are in another group.
        place = F.pmod(F.xxhash64("id", "bucket"), F.lit(leads))
        chosen = waiting.groupBy("bucket", place.alias("place")).agg(F.min("id").alias("id")).select("bucket", "id")
        lead = waiting.join(chosen, ["bucket", "id"]) if turn < len(LEADS) - 1 else waiting
        lead = lead.select("bucket", *[F.col(c).alias(f"lead_{c}") for c in ("id", "root", "size", *PARITY)])
        met = waiting.join(lead, "bucket").where((F.col("root") != F.col("lead_root")) & alike)
        pairs = met.select(F.least("id", "lead_id").alias("a"), F.greatest("id", "lead_id").alias("b")).distinct()
        pairs = saved(pairs.join(seen, ["a", "b"], "left_anti") if seen is not None else pairs, f"{path}/pairs-{turn}")
        found = saved(similar(pairs, sets, threshold, id_type), f"{path}/links-{turn}")
        seen = pairs if seen is None else seen.union(pairs)
        links = found if links is None else links.union(found)
        roots = components(links) if roots is None or not found.isEmpty() else roots
        if turn == len(LEADS) - 1:
            break
        rest = waiting.join(chosen, ["bucket", "id"], "left_anti").drop("root").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
        several = saved(rest.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x != y").select("bucket"), f"{path}/several-{turn}")
        waiting = saved(rest.join(several, "bucket"), f"{path}/waiting-{turn}")
        if waiting.isEmpty():
            break

    degree = links.select(F.explode(F.array("a", "b")).alias("first")).groupBy("first").count()
    grouped = firsts.join(roots.withColumnRenamed("id", "first"), "first", "left").join(degree, "first", "left")
    grouped = grouped.select("text_1", "text_2", F.coalesce("root", "first").alias("group_id"), F.coalesce("count", F.lit(0)).alias("n_links"))
    rows = sketch.select("id", "text_1", "text_2", "words").join(grouped, ["text_1", "text_2"], "left")
    own = F.when(F.col("words") > 0, F.col("group_id")).otherwise(F.col("id"))
    return rows.select(F.col("id").alias(id_column), F.when(F.col("id").isNotNull(), own).alias("group_id"), F.when(F.col("words") > 0, F.col("n_links")).otherwise(0).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but the smallest id of every near-duplicate group.

    Null and empty texts stay, as do rows without an id. Rows of one id with different texts are told
    apart, so each stays unless its own text is a near copy. Of rows that repeat both, one stays.
    """
    text = docs[text_column].cast("string")
    key = F.when(docs[id_column].isNotNull(), F.struct(docs[id_column].alias("id"), F.xxhash64(text).alias("tag"))).alias("key")
    groups = near_duplicate_groups(docs.select(key, text.alias("text")), threshold, "key", "text")
    others = groups.where(F.col("key") != F.col("group_id")).select(F.col("key").alias("dropped")).distinct()
    rows = packed(docs, key=key)
    kept = rows.join(others, F.col("key") == F.col("dropped"), "left_anti")
    if not groups.where(F.col("key").isNotNull()).groupBy("key").count().where("count > 1").isEmpty():
        kept = kept.where(F.col("key").isNotNull()).dropDuplicates(["key"]).unionByName(kept.where(F.col("key").isNull()))
    return kept.select("row.*")
