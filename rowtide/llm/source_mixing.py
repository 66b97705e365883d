"""Repeat or thin out documents so that every source gets its target share.

Each document is repeated a Poisson-distributed number of times whose mean is its
source's target size over its actual size. The number is the inverse of the
distribution function at a uniform value hashed from the seed and the document's id, so
that it depends on nothing else: a lost task repeats the same copies, and documents can
be drawn in any order on any machine. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.texts import packed
from rowtide.session import per_group


def _uniform(*parts: Column) -> Column:
    """A value in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, smoothing: float, total: float | None, source_column: str) -> DataFrame:
    """``source``, its number of rows ``n`` and the mean number of copies ``rate`` of each of them."""
    sizes = docs.groupBy(docs[source_column].alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("n").cast("double"), F.lit(smoothing)))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))]) if weights else F.lit(None).cast("map<string,double>")
        weighted = sizes.withColumn("weight", F.coalesce(given[F.col("source").cast("string")], F.lit(0.0)))
    weight, rows = weighted.agg(F.sum("weight"), F.sum("n")).first()
    wanted = total if total is not None else rows or 0
    return weighted.select("source", "n", (F.col("weight") * F.lit(wanted / weight if weight else 0.0) / F.col("n")).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """Add ``steps``: the distribution function at 0, 1, 2 ... copies, up to where it reaches 1 in double precision."""
    most = F.ceil(F.col("rate") + 12 * F.sqrt("rate") + 30).cast("int")
    upto = Window.partitionBy("source").orderBy("k")
    terms = rates.where("rate > 0").select("source", "rate", F.explode(F.sequence(F.lit(0), most)).alias("k"))
    terms = terms.withColumn("log_p", F.sum(F.when(F.col("k") == 0, -F.col("rate")).otherwise(F.log(F.col("rate") / F.col("k")))).over(upto))
    terms = terms.withColumn("below", F.sum(F.exp("log_p")).over(upto))
    return terms.groupBy("source").agg(F.array_sort(F.collect_list("below")).alias("steps"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    smoothing: float = 0.5,
    total: float | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    copy_column: str = "copy",
) -> DataFrame:
    """Return all columns of ``docs`` and the number of the copy (from 1), in a random order over all partitions.

    ``weights`` gives the sources' target weights; a source that it lacks gets none. Without
    it a source's weight is its number of rows to the power ``smoothing``, which lifts small
    sources and lowers large ones. ``total`` is the expected number of rows that come out,
    by default as many as go in. Rows of a null source form a source of their own, which only
    ``smoothing`` can give weight. Rows that share an id are repeated equally often; a null id
    is replaced by a hash of the row's text columns. An empty table gives an empty one. A
    column that already has the name ``copy_column`` is replaced.
    """
    docs = docs.drop(copy_column)
    steps = per_group(poisson_steps(repetition_rates(docs, weights, smoothing, total, source_column)))
    text_columns = [docs[f"`{f.name}`"] for f in docs.schema if f.dataType.simpleString() == "string"]
    key = F.coalesce(docs[id_column].cast("string"), F.xxhash64(*(text_columns or [F.lit(0)])).cast("string"))
    rows = packed(docs, source=docs[source_column], key=key)
    drawn = rows.join(steps, rows["source"].eqNullSafe(steps["source"])).select(
        "row", "key", F.size(F.filter("steps", lambda below: below <= _uniform(F.lit(seed), F.col("key")))).alias("times")
    )
    copies = drawn.where("times > 0").select("row", "key", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("nth"))
    order = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "nth"))
    return order.repartition("place").sortWithinPartitions("place").select("row.*", F.col("nth").alias(copy_column))
