"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import work_dir


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it from there.

    Loops cut their lineage this way: a lost executor costs one pass at most, and the plan of a
    pass does not grow with the passes before it.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id of its component) of every id in ``links`` (columns ``a``, ``b``).

    Each pass gives every id the smallest root among its neighbours and then follows that
    root's own root, which halves the remaining distance.
    """
    path = work_dir(links.sparkSession, "components")
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{path}/links")
    roots = saved(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("root")), f"{path}/roots")
    for turn in count():
        near = both.join(roots, both["b"] == roots["id"]).groupBy("a").agg(F.min("root").alias("near"))
        closer = roots.join(near, roots["id"] == near["a"]).select("id", "root", F.least("root", "near").alias("next"))
        above = roots.select(F.col("id").alias("next"), F.col("root").alias("top"))
        moved = saved(closer.join(above, "next").select("id", F.col("top").alias("root"), (F.col("top") != F.col("root")).alias("moved")), f"{path}/roots-{turn}")
        roots = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return roots
