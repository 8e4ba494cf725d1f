"""Shuffle rows uniformly into shards of equal size.

A uniform shuffle sends a random number of rows from each partition to each shard. Those numbers form a
matrix whose rows add up to the partition sizes and whose columns add up to the shard sizes; it is drawn
exactly, from hypergeometric distributions. No one needs the whole matrix: the places in the shards are shared out between
the first and the second half of the partitions, then within each half, and a partition follows this down to its own row.
It deals its rows out at random by that row, the rows are exchanged, and every shard is permuted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsflow.llm.totals import running_totals
from opsflow.session import scratch_path, ship_by_value

ship_by_value(__name__)


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """Good ones among ``drawn`` taken without replacement, for counts of any size.

    Inverts the distribution over all values within twelve standard deviations of the most likely one, which
    leaves out less than the rounding of a double.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    total = good + bad
    likely = (drawn + 1) * (good + 1) // (total + 2)
    spread = 12 * int(np.sqrt(drawn * (good / total) * (bad / total) * ((total - drawn) / max(1, total - 1)))) + 30
    low, high = max(low, likely - spread), min(high, likely + spread)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) * (drawn - k)) - np.log((k + 1) * (bad - drawn + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(weights - weights.max()))
    return low + int(np.searchsorted(below, rng.random() * below[-1], side="right"))


def draw_counts(rng: np.random.Generator, left: list[int], drawn: int) -> list[int]:
    """How many of ``drawn`` rows go to each shard when the shards have ``left`` places left."""
    out, places = [], sum(left)
    for room in left:
        places -= room
        out.append(draw_hypergeometric(rng, room, places, drawn))
        drawn -= out[-1]
    return out


def communication_row(before: np.ndarray, part: int, shards: int, seed: int) -> list[int]:
    """Rows that partition ``part`` sends to each shard. Shard sizes differ by one at most.

    ``before`` holds the number of rows ahead of each partition, and of all rows at its end. The draws depend on the seed
    only, so the rows of all partitions fit together.
    """
    total = int(before[-1])
    places = [total // shards + (s < total % shards) for s in range(shards)]
    low, high = 0, len(before) - 1
    while high - low > 1:
        middle = (low + high) // 2
        first = draw_counts(np.random.default_rng([seed, low, high]), places, int(before[middle] - before[low]))
        if part < middle:
            places, high = first, middle
        else:
            places, low = [a - b for a, b in zip(places, first, strict=True)], middle
    return places


def _number_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, seen = TaskContext.get().partitionId(), 0
    for batch in batches:
        n = batch.num_rows
        yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.full(n, part, np.int32)), pa.array(np.arange(seen, seen + n))], ["row", "part", "nth"])
        seen += n


def _deal(part: pd.Series, nth: pd.Series, before: np.ndarray, shards: int, seed: int) -> pd.DataFrame:
    """Shard of each row of a partition, and a random key for its order there."""
    shard, key = np.empty(len(part), np.int32), np.empty(len(part), np.int64)
    for p in part.unique():
        counts = communication_row(before, int(p), shards, seed)
        rng, own = np.random.default_rng([seed, p]), (part == p).to_numpy()
        shard[own] = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), counts))[nth[own]]
        key[own] = rng.integers(-(2**63), 2**63 - 1, size=sum(counts))[nth[own]]
    return pd.DataFrame({"shard": shard, "key": key})


def shuffle_to_shards(rows: DataFrame, shards: int, seed: int = 29) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps), all orders equally likely.

    Any columns and values are allowed; columns named shard or slot are replaced. The rows are stored once, numbered within
    their partition, so that each gets the same shard whenever a task runs again, and moved once.
    """
    own = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    row = rows.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))
    schema = T.StructType([row.schema["row"], T.StructField("part", T.IntegerType()), T.StructField("nth", T.LongType())])
    path = scratch_path(rows.sparkSession, "numbered-rows")
    row.mapInArrow(_number_rows, schema).write.parquet(path)
    stored = rows.sparkSession.read.schema(schema).parquet(path)
    # One number for each partition.
    sizes = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}
    before = np.cumsum([0, *(sizes.get(p, 0) for p in range(max(sizes, default=-1) + 1))])
    deal = F.pandas_udf(lambda part, nth: _deal(part, nth, before, shards, seed), "shard int, key long")
    dealt = stored.withColumn("dealt", deal("part", "nth")).select("row", "dealt.shard", "dealt.key")
    placed = running_totals(dealt, ["shard"], "key", F.lit(1), "slot", n_rows=sum(sizes.values()))
    return placed.select("row.*", "shard", F.col("slot").cast("long").alias("slot"))
