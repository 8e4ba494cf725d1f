"""Ordered lookups per key without putting a whole key into one task.

Spark has no as-of join, and a window over a whole key would send a hot key's history to a single
task. So the order is also cut into buckets (a seq range, an hour of time): inside a (key, bucket) the
lookup is an ordinary window over a bounded slice, and whatever comes from earlier buckets is carried
in from one summary row per (key, bucket), which is orders of magnitude smaller than the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16
HOUR_MICROS = 3600 * 1_000_000

_B = "_ord_bucket"


def seq_bucket(seq: str, width: int = DEFAULT_BUCKET_WIDTH) -> Column:
    """Buckets of a unique whole-number order column: at most ``width`` rows each."""
    return F.floor(F.col(seq) / F.lit(width))


def hour_bucket(ts: str) -> Column:
    """Hour buckets of a timestamp column."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(HOUR_MICROS))


def last_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    bucket: Column | str,
    inclusive: bool = False,
    start: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the ``value`` of the last row before this one (by ``order``) among rows of the
    same ``keys`` with a non-null ``value``; with ``inclusive`` the row itself counts too.
    ``order`` must order the rows of a key totally and agree with ``bucket``. Where ``bucket`` names a column of ``rows``,
    further lookups over it find the rows in place and need no shuffle. ``start`` has the ``value`` of some ``keys`` before
    their first row."""
    keys, order = list(keys), list(order)
    b = bucket if isinstance(bucket, str) else _B
    with_b = rows if isinstance(bucket, str) else rows.withColumn(_B, bucket)
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = with_b.withColumn("_ord_local", F.last(value, ignorenulls=True).over(inside))

    filled = F.col(value).isNotNull()
    summary = with_b.groupBy(*keys, b).agg(
        F.max_by(F.when(filled, F.col(value)), F.when(filled, F.struct(*order))).alias("_ord_last")
    )
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, b, F.last("_ord_last", ignorenulls=True).over(earlier).alias("_ord_carried"))
    if start is not None:
        # One row per bucket meets the start values, not every row.
        carried = carried.join(start.select(*keys, F.col(value).alias("_ord_start")), keys, "left").select(
            *keys, b, F.coalesce("_ord_carried", "_ord_start").alias("_ord_carried")
        )

    return (
        local.join(carried, [*keys, b], "left")
        .withColumn(out, F.coalesce(F.col("_ord_local"), F.col("_ord_carried")))
        .drop(_B, "_ord_local", "_ord_carried")
    )


def running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str, bucket: Column
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over this row and all earlier rows of the same ``keys``."""
    keys, order = list(keys), list(order)
    with_b = rows.withColumn(_B, bucket)
    inside = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = with_b.withColumn("_ord_local", F.sum(value).over(inside))
    summary = with_b.groupBy(*keys, _B).agg(F.sum(value).alias("_ord_sum"))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, _B, F.coalesce(F.sum("_ord_sum").over(earlier), F.lit(0)).alias("_ord_carried"))
    return (
        local.join(carried, [*keys, _B], "left")
        .withColumn(out, F.col("_ord_local") + F.col("_ord_carried"))
        .drop(_B, "_ord_local", "_ord_carried")
    )
