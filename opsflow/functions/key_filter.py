"""Leave out rows whose key can't match before their large columns are moved to a join.

A hash of every wanted key sets one bit of a bitmap, 16 bits or more per key. The bitmap is small enough to send to every task
that reads the large table, and there leaves only the wanted rows and about one in sixteen of the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# Bitmaps above this size are not sent out: the join that follows then sorts out the rows by itself.
MAX_BITMAP_BYTES = 256 << 20


def keep_possible_matches(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``; never loses a match. Null keys match nothing.

    ``wanted`` is read twice, so it should be stored or cheap.
    """
    n = wanted.count()
    bits = 1 << max(n * BITS_PER_KEY - 1, 1).bit_length()
    if bits // 8 > MAX_BITMAP_BYTES:
        return rows
    # Bit numbers start from 1.
    bit = F.pmod(F.xxhash64(*keys), F.lit(bits)) + 1
    maps = wanted.dropna(subset=keys).select(bit.alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_map")
    )
    placed = rows.dropna(subset=keys).withColumn("_at", bit)
    place = F.bitmap_bit_position("_at")
    byte = F.conv(F.hex(F.expr("substring(_map, cast(bitmap_bit_position(_at) div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = placed.join(F.broadcast(maps), F.bitmap_bucket_number("_at") == F.col("_part"))
    return found.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)
