"""Judge URLs by lists of allowed and blocked hosts and paths.

The rules are kept as one file: 64-bit xxhash keys in ascending order, then the rules
themselves. Every executor gets the file once and maps it into memory. A URL is probed
under each parent domain and path prefix that a rule could have, by binary search over
all probes of a batch at once; the stored rule then confirms each hit, so that two
strings with equal hashes can never be taken for one another.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import work_dir

_URL = re.compile(r"(?s).*?://([^/?#]*)([^?#]*)")
_CAPITALS = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters in lower case) and path; both are empty without ``://``."""
    found = _URL.match(url or "")
    return (found[1].translate(_CAPITALS), found[2]) if found else ("", "")


def pack_rules(rules: Iterable[tuple[str, str]]) -> bytes:
    """``(verdict, rule)`` pairs as a digest file: header length, JSON header, keys, text ends, texts.

    A rule is a host followed by a path that starts with ``/``. Of equal rules the last holds.
    """
    verdicts = {rule: verdict for verdict, rule in rules}
    for rule, verdict in verdicts.items():
        if "/" not in rule or verdict not in ("allow", "block"):
            raise ValueError(f"not a rule: {verdict} {rule}")
    keyed = sorted((xxhash.xxh64_intdigest(r), f"{v[0]}{r}".encode()) for r, v in verdicts.items())
    lengths = sorted({len(r) - r.index("/") for r in verdicts}, reverse=True)
    header = json.dumps({"rules": len(keyed), "path_lengths": lengths}).encode()
    header += b" " * (-len(header) % 8)
    keys = np.array([k for k, _ in keyed], np.uint64)
    ends = np.cumsum([0] + [len(t) for _, t in keyed], dtype=np.int64)
    return b"".join([np.int64(len(header)).tobytes(), header, keys.tobytes(), ends.tobytes(), *(t for _, t in keyed)])


class RuleFile:
    """A digest file mapped into memory; only the pages that probes touch are read."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        start = 8 + int(data[:8].view(np.int64)[0])
        header = json.loads(bytes(data[8:start]))
        n = header["rules"]
        self.path_lengths = header["path_lengths"]
        self.keys = data[start : start + 8 * n].view(np.uint64)
        self.ends = data[start + 8 * n : start + 16 * n + 8].view(np.int64)
        self.texts = data[start + 16 * n + 8 :]

    def find(self, probes: list[str]) -> list[str | None]:
        """For each probe the first letter of the verdict and the rule, or None."""
        if not len(self.keys) or not probes:
            return [None] * len(probes)
        wanted = np.fromiter((xxhash.xxh64_intdigest(p) for p in probes), np.uint64, len(probes))
        at = np.searchsorted(self.keys, wanted)
        found: list[str | None] = [None] * len(probes)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted):
            k = at[i]
            while k < len(self.keys) and self.keys[k] == wanted[i]:
                text = bytes(self.texts[self.ends[k] : self.ends[k + 1]]).decode()
                if text[1:] == probes[i]:
                    found[i] = text
                k += 1
        return found


@lru_cache(maxsize=4)
def _opened(path: str) -> RuleFile:
    return RuleFile(path)


def _probes(host: str, path: str, lengths: list[int]) -> list[str]:
    """Every string that a fitting rule could be, longest first."""
    labels = host.split(".")
    domains = [".".join(labels[i:]) for i in range(len(labels))] if host else []
    prefixes = [path[:n] for n in lengths if n <= len(path)]
    return sorted((d + p for d in domains for p in prefixes), key=len, reverse=True)


def share_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Write the digest file to the shared folder, hand it to every executor and return its name."""
    target = work_dir(spark, "url-rules") + ".digest"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(pack_rules(rules)))
    out.close()
    spark.sparkContext.addFile(target)
    return target.rsplit("/", 1)[1]


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """Return the id, ``host``, ``path``, the longest fitting ``rule`` and the ``verdict`` of every row.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path.
    URLs that no rule fits get ``default``: a block list names what must go, the rest stays.
    A null URL, or one without ``://``, has an empty host and path and fits no rule. Equal
    rows give equal rows; an empty table gives an empty one; other columns are ignored.
    """
    name = share_rules(pages.sparkSession, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = _opened(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(u) for u in batch.column("url").to_pylist()]
            probes = [_probes(h, p, listed.path_lengths) for h, p in parts]
            hits = iter(listed.find([p for own in probes for p in own]))
            best = []
            for own in probes:
                fitting = [h for h in (next(hits) for _ in own) if h]
                best.append(fitting[0] if fitting else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([h for h, _ in parts], pa.string()),
                    pa.array([p for _, p in parts], pa.string()),
                    pa.array([b and b[1:] for b in best], pa.string()),
                    pa.array([default if b is None else "allow" if b[0] == "a" else "block" for b in best], pa.string()),
                ],
                ["id", "host", "path", "rule", "verdict"],
            )

    id_type = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(pages[id_column].alias("id"), pages[url_column].cast("string").alias("url"))
    judged = rows.mapInArrow(judge, f"id {id_type}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", id_column) if id_column != "id" else judged
