"""Find passages of test items in documents, also where some letters differ.

An item may differ from a passage by a number of edits that grows with its length. It is
cut into one piece more than that. However the edits fall, one piece at least stands in the
passage as it is. One automaton finds all pieces of all items in a single pass over a text.
Around each hit the edit distance is then computed for a whole column of the comparison at
once, with one bit for each letter of the item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.texts import packed

#: Edits allowed for each letter of an item.
ERROR_RATE = 0.05

#: Shorter items may stand in a text by chance: unless told otherwise, they drop no document.
LEAST_LETTERS = 40

#: Letters of test items that one pass over the documents looks for; more items take more passes.
BLOCK_LETTERS = 4 << 20


def plain(text: str | None) -> str:
    """Small letters, and one space for any white space."""
    return " ".join((text or "").lower().split())


def cut_item(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors + 1`` pieces of nearly equal length, each with its place in the item."""
    edges = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def nearest_passage(item: str, text: str) -> tuple[int, int]:
    """Least number of edits between the item and any passage of ``text``, and where the first such passage ends."""
    whole = (1 << len(item)) - 1
    last = 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    # Bits of ``up`` and ``down`` tell where the distance rises or falls by one from letter to letter of the item.
    up, down, distance, best = whole, 0, len(item), (len(item), 0)
    for i, letter in enumerate(text):
        same = places.get(letter, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = down | (whole & ~(diagonal | up))
        right_down = up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & whole, right_down << 1 & whole
        up = right_down | (whole & ~((same | down) | right_up))
        down = right_up & (same | down)
        if distance < best[0]:
            best = (distance, i + 1)
    return best


def stands_alone(text: str, first: int, last: int) -> bool:
    """Whether neither end of a passage lies within a word."""
    within = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not within(first) and not within(last)


class ItemFinder:
    """An automaton over the pieces of all items; an item too short for an edit is a single piece."""

    def __init__(self, items: Iterable[str], error_rate: float):
        self.items = [(item, int(len(item) * error_rate)) for item in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (item, errors) in enumerate(self.items):
            for place, piece in cut_item(item, errors):
                pieces.setdefault(piece, []).append((k, place + len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, whose in pieces.items():
            self.automaton.add_word(piece, whose)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str]]:
        """Number of each item in the text, its least distance and the passage's text."""
        windows: dict[int, list[list[int]]] = {}
        short: set[int] = set()
        for end, whose in self.automaton.iter(text):
            for k, before in whose:
                item, errors = self.items[k]
                if not errors:
                    if k not in short and stands_alone(text, end + 1 - len(item), end + 1):
                        short.add(k)
                    continue
                first = end + 1 - before - errors
                last = first + len(item) + 2 * errors
                own = windows.setdefault(k, [])
                # A piece that the item repeats can open a window late: a later hit may reach further back.
                while own and first <= own[-1][1]:
                    before_it = own.pop()
                    first, last = min(first, before_it[0]), max(last, before_it[1])
                own.append([first, last])
        found = [(k, 0, self.items[k][0]) for k in sorted(short)]
        for k, own in sorted(windows.items()):
            item, errors = self.items[k]
            best = (errors + 1, "")
            for first, last in own:
                window = text[max(0, first) : last]
                distance, end = (0, window.index(item) + len(item)) if item in window else nearest_passage(item, window)
                if distance < best[0]:
                    best = (distance, window[max(0, end - len(item)) : end])
            if best[0] <= errors:
                found.append((k, *best))
        return found


#: Of each broadcast list the automaton that a worker has built from it.
_finders: dict[int, tuple[list, ItemFinder]] = {}


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_letters: int = BLOCK_LETTERS,
    shortest: int = 1,
) -> DataFrame:
    """Return ``row`` (all columns) and ``leaks``, an array of ``item_id``, ``distance`` and ``passage``.

    An item leaks into a document if some passage of the text differs from it by at most
    ``error_rate`` edits for each letter. Case and the kind of white space make no difference.
    ``distance`` is that of the nearest passage. An item too short for a single edit leaks only where it stands as
    it is, not within a word. Items with fewer than ``shortest`` letters, null and empty ones take no
    part; equal items leak each under its own id. A null or empty text has no leaks.
    Equal rows get equal leaks; an empty table gives an empty one; columns may have any names.
    """
    spark, id_type = docs.sparkSession, items.schema[item_id_column].dataType.simpleString()
    leak_type = f"array<struct<item_id:{id_type},distance:int,passage:string>>"
    asked = items.select(items[item_id_column].alias("id"), items[item_text_column].cast("string").alias("text"))
    asked = asked.where(F.length("text") >= max(1, shortest)).distinct()
    blocks = -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // block_letters)
    rows = packed(docs, text=docs[text_column].cast("string"))
    leaks = [F.array().cast(leak_type)]
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).orderBy("id", "text").toArrow()
        texts = [plain(t) for t in part["text"].to_pylist()]
        listed = [(i, t) for i, t in zip(part["id"].to_pylist(), texts, strict=True) if len(t) >= max(1, shortest)]
        kind = pa.list_(pa.struct([("item_id", part["id"].type), ("distance", pa.int32()), ("passage", pa.string())]))
        leaks.append(_searched(spark, listed, error_rate, leak_type, kind)(F.col("text")))
    return rows.select("row", F.concat(*leaks).alias("leaks"))


def _searched(spark: SparkSession, listed: list[tuple], error_rate: float, leak_type: str, kind: pa.DataType) -> Callable:
    shared = spark.sparkContext.broadcast(listed)

    @F.arrow_udf(leak_type)
    def search(column: pa.Array) -> pa.Array:
        listed = shared.value
        if id(listed) not in _finders:
            _finders[id(listed)] = listed, ItemFinder([t for _, t in listed], error_rate)
        finder = _finders[id(listed)][1]
        out = []
        for text in column:
            found = finder.find(plain(text.as_py())) if listed else []
            out.append([{"item_id": listed[k][0], "distance": d, "passage": p} for k, d, p in found])
        return pa.array(out, kind)

    # A filter on the leaks would otherwise search every text a second time.
    return search.asNondeterministic()


def without_leaks(docs: DataFrame, items: DataFrame, shortest: int = LEAST_LETTERS, **options) -> DataFrame:
    """The rows of ``docs`` into which no item of at least ``shortest`` letters leaks; see ``find_leaks``."""
    return find_leaks(docs, items, shortest=shortest, **options).where(F.size("leaks") == 0).select("row.*")
