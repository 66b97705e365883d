"""The tree of shared beginnings of many conversations.

A node is a sequence of first turns that at least one conversation has. Conversations are grouped by
blocks of several turns first. Only where conversations go on with different blocks are their single
turns compared, and then once for each distinct block, however many conversations have it.

A sequence of turns is known by 128 bits: the XOR of two hashes of every turn with its number. The
hash of a block is therefore that of what it adds, and no text is needed after the first pass.

The conversation with the smallest id among a node's members owns it. The nodes that one
conversation owns form a chain, from the turn where it leaves those of smaller ids to its end. Sums over
subtrees follow from sums along chains, so their cost grows with the number of turns, not with the
depth of the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.ordered import placed, running
from rowtide.session import work_dir

#: Turns of a block.
BLOCK = 4
#: Most conversation ids joined into one text while the members that end at a node are hashed: 2 to this power.
SLICE_BITS = 16


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _paths(turns: DataFrame, path: str) -> DataFrame:
    """Every turn with its ``depth``, the id ``a, b`` of the node it leads to, and ``from_a, from_b`` of the one before."""
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    # Only id and turn bound the pieces, so that no long text has to.
    ordered = said.repartitionByRange("conv_id", "turn").sortWithinPartitions("conv_id", "turn", "role", "text")
    hashes = [F.xxhash64(F.lit(seed), "role", "text").alias(f"said_{seed}") for seed in (1, 2)]
    counted = running(placed(ordered.select("conv_id", *hashes, F.char_length("text").alias("chars")), f"{path}/turns"),
                      "conv_id", F.sum, depth=F.lit(1).cast("bigint"))
    own = [F.xxhash64(F.lit(seed), "depth", "said_1", "said_2").alias(f"own_{seed}") for seed in (1, 2)]
    numbered = _stored(counted.select("conv_id", "piece", "place", "depth", "chars", *own), f"{path}/numbered")
    known = running(numbered, "conv_id", F.bit_xor, a=F.col("own_1"), b=F.col("own_2"))
    return _stored(known.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_1")).alias("from_a"),
                                F.col("b").bitwiseXOR(F.col("own_2")).alias("from_b"), "chars"), f"{path}/paths")


def _nodes(paths: DataFrame, path: str) -> DataFrame:
    """The nodes below the root: ``a, b, from_a, from_b, depth, chars``, number of members ``n`` and ``owner``."""
    step = F.struct("depth", "a", "b", "from_a", "from_b", "chars")
    blocks = paths.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK).alias("block")).agg(F.sort_array(F.collect_list(step)).alias("steps"))
    first, last = F.col("steps")[0], F.element_at("steps", -1)
    ends = [first["from_a"].alias("from_a"), first["from_b"].alias("from_b"), last["a"].alias("a"), last["b"].alias("b")]
    distinct = _stored(
        blocks.select("conv_id", "steps", *ends).groupBy("from_a", "from_b", "a", "b")
        .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("owner"), F.first("steps").alias("steps")), f"{path}/blocks")
    forks = _stored(distinct.groupBy("from_a", "from_b").agg(F.count(F.lit(1)).alias("ways")).where("ways > 1"), f"{path}/forks")

    def opened(found: DataFrame) -> DataFrame:
        return found.select("n", "owner", F.explode("steps").alias("s")).select("s.*", "n", "owner")

    alone = opened(distinct.join(forks, ["from_a", "from_b"], "left_anti"))
    shared = opened(distinct.join(forks, ["from_a", "from_b"], "left_semi")).groupBy("a", "b").agg(
        *[F.min(c).alias(c) for c in ("depth", "from_a", "from_b", "chars")], F.sum("n").alias("n"), F.min("owner").alias("owner"))
    return alone.unionByName(shared)


def _digests(ends: DataFrame, path: str) -> DataFrame:
    """For each node ``a, b`` where conversations end, the SHA-256 of their ids in order, joined by commas.

    Ids are joined in slices first, on all tasks. A node's slices then pass through one hash in order, so
    a task never holds more than a few of them.
    """
    ordered = placed(ends.select("a", "b", "conv_id"), path, ["a", "b", "conv_id"])
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    slices = ordered.groupBy("a", "b", F.shiftright("place", SLICE_BITS).alias("slice")).agg(ids.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, text in zip(*[batch.column(c).to_pylist() for c in ("a", "b", "ids")], strict=True):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(text.encode())
            yield _table(done)
        if node is not None:
            yield _table([(*node, digest.hexdigest())])

    return slices.repartition("a", "b").sortWithinPartitions("a", "b", "slice").mapInArrow(hashed, "a BIGINT, b BIGINT, ends_sha256 STRING")


def _table(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, text = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(text, pa.string())], ["a", "b", "ends_sha256"])


def conversation_tree(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, from the root, which has none.

    ``turns`` holds ``conv_id, turn, role, text``. Turns count in the order of ``turn``, null first; turns
    of equal number by role and text. Null roles and texts equal empty ones. Repeated rows are turns of their
    own. Turns without a ``conv_id`` belong to no conversation. ``members`` lists the ids of conversations that
    may have no turns. Without any conversation there is no node. Other columns are ignored.

    Returns ``conv_id`` (smallest member) and ``depth``, which together name the node; ``parent_conv_id``;
    ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless nodes of its subtree, itself
    included; ``saved_tokens``, the code points that its subtree need not repeat if each node is stored once;
    and ``ends_sha256``, a hash of the ids of the conversations that end here.
    """
    path = work_dir(turns.sparkSession, "conversation-tree")
    paths = _paths(turns, path)
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv_id", "last.*")
    if members is not None:
        silent = members.select(F.col("conv_id").cast("bigint").alias("conv_id")).where(F.col("conv_id").isNotNull()).distinct()
        zero = F.lit(0).cast("bigint")
        ends = ends.unionByName(silent.join(ends, "conv_id", "left_anti").select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b")]))
    ends = _stored(ends, f"{path}/ends")
    root = ends.agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("owner")).where("n > 0").selectExpr(
        "0L AS depth", "0L AS a", "0L AS b", "CAST(NULL AS BIGINT) AS from_a", "CAST(NULL AS BIGINT) AS from_b", "0 AS chars", "n", "owner")
    found = _stored(_nodes(paths, path).unionByName(root), f"{path}/found")

    children = found.groupBy(F.col("from_a").alias("a"), F.col("from_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = found.join(children, ["a", "b"], "left").select(
        "*", F.col("n_children").isNull().cast("bigint").alias("leaf"), ((F.col("n") - 1) * F.col("chars")).alias("saved"))
    nodes = placed(counted, f"{path}/nodes", ["owner", F.desc("depth")])

    # What a chain holds counts for all nodes that its conversation passes before the chain begins.
    top = F.min(F.struct("depth", "from_a", "from_b")).alias("top")
    chains = _stored(nodes.groupBy("owner").agg(top, F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")).select("owner", "top.*", "leaf", "saved"),
                     f"{path}/chains")
    passed = paths.select("conv_id", F.col("depth").alias("passed"), "a", "b").join(chains, F.col("conv_id") == F.col("owner")).where("passed < depth")
    below = passed.select("a", "b", "leaf", "saved").unionByName(chains.where("depth > 0").selectExpr("0L AS a", "0L AS b", "leaf", "saved"))
    below = below.groupBy("a", "b").agg(F.sum("leaf").alias("leaf_below"), F.sum("saved").alias("saved_below"))
    parents = _stored(
        chains.select("owner", "depth", F.col("from_a").alias("a"), F.col("from_b").alias("b"))
        .join(found.select("a", "b", F.col("owner").alias("parent")), ["a", "b"]).select("owner", "depth", "parent"), f"{path}/parents")

    summed = running(nodes, "owner", F.sum, leaves=F.col("leaf"), saving=F.col("saved"))
    whole = (
        summed.join(below, ["a", "b"], "left").join(_digests(ends, f"{path}/ended"), ["a", "b"], "left").join(parents, ["owner", "depth"], "left")
    )
    return whole.select(
        F.col("owner").alias("conv_id"), "depth",
        F.when(F.col("depth") > 0, F.coalesce("parent", "owner")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
        (F.col("leaves") + F.coalesce("leaf_below", F.lit(0))).alias("n_leaves"),
        (F.col("saving") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
