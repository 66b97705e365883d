"""Number of tokens that a trained vocabulary cuts each text into.

Most words of a text are tokens of their own. Which vocabulary strings encode alone as
one token is proved once, by encoding each of them; such words are counted by a set
look-up. Only the remaining words go through the vocabulary's merges, once for each
distinct word.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowtide.llm import texts

#: Distinct words whose counts a worker remembers, unless one batch has more.
REMEMBERED_WORDS = 400_000

#: str.split() also cuts at these four separators, which the vocabulary takes as characters.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_WHITE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def whole_tokens(tokenizer: Tokenizer) -> set[str]:
    """The words that encode alone as exactly one token, proved by encoding every vocabulary string."""
    suffix = tokenizer.model.end_of_word_suffix or ""
    words = [w.removesuffix(suffix) for w in tokenizer.get_vocab(with_added_tokens=False)]
    words = [w for w in words if w.isascii() and w and not _WHITE.search(w)]
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return {w for w, e in zip(words, encoded, strict=True) if len(e.ids) == 1}


def keep_common(known: dict[str, int], words: set[str], whole: set[str]) -> None:
    """Forget the remembered words that do not stand in ``words``, except those that are one token."""
    common = {w: known[w] for w in words.intersection(known)}
    known.clear()
    known.update(dict.fromkeys(whole, 1) | {"": 0} | common)


@lru_cache(maxsize=2)
def _loaded(definition: str) -> tuple[Tokenizer, dict[str, int]]:
    return Tokenizer.from_str(definition), {}


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 2048) -> DataFrame:
    """Return the id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of every row.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file whose pre-tokenizer drops white
    space, so that no token crosses it and the count of a text is the sum over its words.
    The counts are those of encoding the whole text without added begin or end tokens.
    A null or empty text has 0 bytes and 0 tokens. Equal rows give equal rows; an empty
    table gives an empty one; other columns are ignored, whatever their names.
    """
    definition = Path(vocabulary).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    if len(tokenizer.encode(" \n ", add_special_tokens=False).ids):
        raise ValueError("the vocabulary keeps white space; its tokens may cross words")
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(tokenizer)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core. By default the tokenizer would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        definition, whole = shared.value
        tokenizer, known = _loaded(definition)
        for batch in texts.chunks(batches, "text", 4 * texts.CHUNK_BYTES):
            ends, _ = texts.utf8(batch.column("text"))
            cut = [(_WHITE.split(t) if _SEPARATORS.search(t) else t.split()) if t else [] for t in batch.column("text").to_pylist()]
            distinct = {w for words in cut for w in words}
            if not known or len(known) + len(distinct.difference(known)) > REMEMBERED_WORDS:
                keep_common(known, distinct, whole)
            rest = list(distinct.difference(known))
            known.update(zip(rest, (len(e.ids) for e in tokenizer.encode_batch(rest, add_special_tokens=False)), strict=True))
            n_tokens = pa.array([sum(map(known.__getitem__, words)) for words in cut], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(ends[1:] - ends[:-1], pa.int64()), n_tokens], ["id", "n_bytes", "n_tokens"]
            )

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].cast("string").alias("text"))
    counted = rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
