"""Running totals and previous rows within a key whose rows may be too many for one task.

A window over such a key would put all of its rows into one task. Here the ordered rows are cut into
pieces, one for each task that wrote them. Totals are taken inside a piece, and what the earlier
pieces of the same key come to is carried over.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import broadcast_if_small

#: How two totals of the same kind make one.
MERGE = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b), F.max: F.greatest}


def placed(rows: DataFrame, path: str, order_by: Sequence[str | Column] = ()) -> DataFrame:
    """Write ``rows`` with their ``piece`` and their ``place``, which rises in their order.

    With ``order_by`` they are sorted by it across all tasks first; otherwise they stay as they are.
    """
    if order_by:
        rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    marks = [F.spark_partition_id().alias("piece"), F.monotonically_increasing_id().alias("place")]
    rows.select("*", *marks).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def running(rows: DataFrame, key: str, total: Callable[[Column], Column], inclusive: bool = True, **values: Column) -> DataFrame:
    """Add, for each name in ``values``, the total of its column over the key's rows up to this one.

    ``rows`` come from ``placed``. ``total`` is ``F.sum``, ``F.bit_xor`` or ``F.max``. Unless
    ``inclusive``, the row itself does not count, so the first row of a key gets NULL. The rows of a null
    key belong together.
    """
    pieces = rows.groupBy(key, "piece").agg(*[total(v).alias(f"_{name}") for name, v in values.items()])
    by_piece = Window.partitionBy(key).orderBy("piece")
    before = by_piece.rowsBetween(Window.unboundedPreceding, -1)
    # At most one key goes on from one piece to the next, so these are fewer than the pieces if rows are sorted by key.
    carried = pieces.select(
        F.col(key).alias("_key"), F.col("piece").alias("_piece"), F.lag("piece").over(by_piece).alias("_last"),
        *[total(F.col(f"_{name}")).over(before).alias(f"_{name}") for name in values],
    ).where(F.col("_last").isNotNull()).drop("_last")
    inside = Window.partitionBy("piece", key).orderBy("place").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = rows.select("*", *[total(v).over(inside).alias(name) for name, v in values.items()])
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("piece") == F.col("_piece"))
    both = local.join(broadcast_if_small(carried), same, "left")
    merged = [F.coalesce(MERGE[total](F.col(n), F.col(f"_{n}")), F.col(n), F.col(f"_{n}")).alias(n) for n in values]
    return both.select(*[c for c in rows.columns if c not in values], *merged)


def with_previous(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add ``previous``: the named columns of the row before in the same key, NULL for its first.

    ``rows`` come from ``placed``.
    """
    return running(rows, key, F.max, inclusive=False, previous=F.struct("place", *columns))
