"""Running totals over groups of any size, without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 20_000


def running_totals(df: DataFrame, keys: list[str], order: str, value: Column, name: str, rows_per_block: int = ROWS_PER_BLOCK, n_rows: int | None = None) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same keys that come earlier in ``order``.

    ``order`` names a long column spread evenly over its range, such as a hash. Its range is cut into
    blocks of about ``rows_per_block`` rows; each block starts from the total of the blocks before it,
    so even a group that holds most of the rows is worked on by many tasks. Rows equal in ``order``
    come in any order, and null keys form a group.
    """
    blocks = max(1, -(-(df.count() if n_rows is None else n_rows) // rows_per_block))
    place = F.least(F.floor((F.col(order) / F.lit(2.0**64) + 0.5) * blocks), F.lit(blocks - 1)).cast("long")
    # As fields of a struct, null keys equal each other, and the join finds the rows where the window left them.
    rows = df.withColumn("_block", place).withColumn("_value", value).withColumn("_group", F.struct(*keys))
    ahead = Window.partitionBy("_group").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_group", "_block").agg(F.sum("_value").alias("_sum"))
    starts = sums.select(F.col("_group").alias("_of"), F.col("_block").alias("_at"), F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_group", "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_before", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    found = placed.join(starts, (F.col("_group") == F.col("_of")) & (F.col("_block") == F.col("_at")))
    return found.withColumn(name, F.col("_start") + F.col("_before")).drop("_block", "_value", "_group", "_before", "_of", "_at", "_start")


def join_by_hot_key(rows: DataFrame, per_key: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` joined with a table of one row per key, found by an aggregation; both keys are longs.

    Adaptive execution splits a hot key only where both sides of a join come straight from a shuffle. An
    aggregated side already lies by its key and would get none, so the join is made on the inverted key.
    """
    return rows.join(per_key, F.bitwise_not(F.col(key)) == F.bitwise_not(F.col(name)))
