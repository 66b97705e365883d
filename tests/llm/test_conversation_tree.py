"""The tree of shared beginnings against a plain version that keeps every sequence. The turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from rowtide.llm import conversation_tree as tree

SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING, depth STRING, a STRING, owner STRING"


def tree_plainly(rows, members):
    said = defaultdict(list)
    for c in members:
        said[c] = []
    for c, turn, role, text in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(turns)] for c, turns in said.items()}
    nodes = defaultdict(list)
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    out = []
    for node, convs in nodes.items():
        subtree = [(n, m) for n, m in nodes.items() if n[: len(node)] == node]
        childless = [n for n, _ in subtree if not any(len(o) == len(n) + 1 and o[:-1] == n for o, _ in subtree)]
        ends = ",".join(str(c) for c in sorted(convs) if len(said[c]) == len(node))
        out.append((
            min(convs), len(node), min(nodes[node[:-1]]) if node else None, len(convs),
            sum(len(n) == len(node) + 1 for n, _ in subtree), len(childless),
            sum((len(m) - 1) * len(n[-1][1]) for n, m in subtree if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("slice_bits", [16, 1])
def test_tree_equals_a_plain_version(spark, monkeypatch, slice_bits):
    monkeypatch.setattr(tree, "SLICE_BITS", slice_bits)
    rng = random.Random(slice_bits)
    rows = []
    for c in range(60):
        # Few different turns, so that conversations share beginnings of every length.
        rows += [(c, t, rng.choice(["user", "user", "assistant"]), rng.choice(["é", "é", "hello"])) for t in range(rng.randrange(1, 12))]
    same = [(t, "user", f"turn {t}") for t in range(9)]
    rows += [(c, *t) for c in range(100, 140) for t in same[: 9 if c % 4 else 5]]
    rows += [(200, None, None, None), (200, None, "", "x"), (200, 0, "user", "é"), (200, 0, "user", "é"), (201, None, "", ""), (None, 1, "user", "é")]
    rows += [(300, t, "user", "long") for t in range(60)]
    turns = spark.createDataFrame([(*r, "d", "a", "o") for r in rows], SCHEMA).repartition(5)
    members = [5, 400, 401]
    got = found(tree.conversation_tree(turns, spark.createDataFrame([(c,) for c in [*members, None, 400]], "conv_id BIGINT")))
    assert got == tree_plainly(rows, members)


def test_small_trees(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert tree.conversation_tree(none).count() == 0
    only = found(tree.conversation_tree(none, spark.createDataFrame([(7,)], "conv_id BIGINT")))
    assert only == tree_plainly([], [7])
