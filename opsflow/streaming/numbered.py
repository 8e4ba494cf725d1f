"""Numbered rows of a stream in Spark's keyed state: how many there are per key, and the value of the highest.

Rows may arrive in any order and more than once. The numbers seen are kept as intervals, so a key whose
numbers are nearly all there takes a few bytes, however many rows it has. A key's numbers are cut into blocks,
each with a state of its own: a busy key is spread over many tasks.

Each micro-batch appends the blocks it changed to a result folder, and readers take each block's newest row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from opsflow.session import ship_by_value

ship_by_value(__name__)

BLOCK = 1_000_000
STATE = "begins array<long>, ends array<long>, top long, value string"
RESULT = "key string, block long, n long, top long, value string"


def add_numbers(begins: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals from ``begins`` up to, but not including, ``ends`` with more numbers in them; neighbours are joined."""
    begins, ends = np.concatenate([begins, numbers]), np.concatenate([ends, numbers + 1])
    if not len(begins):
        return begins, ends
    order = np.argsort(begins, kind="stable")
    begins, reach = begins[order], np.maximum.accumulate(ends[order])
    gap = begins[1:] > reach[:-1]
    return begins[np.concatenate([[True], gap])], reach[np.concatenate([gap, [True]])]


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    begins, ends, top, value = state.get if state.exists else ([], [], None, None)
    begins, ends = np.array(begins, np.int64), np.array(ends, np.int64)
    for frame in frames:
        begins, ends = add_numbers(begins, ends, frame["number"].to_numpy(np.int64))
        valued = frame[frame["value"].notna()]
        if len(valued):
            highest = valued.loc[valued["number"].idxmax()]
            if top is None or highest["number"] > top:
                top, value = int(highest["number"]), highest["value"]
    state.update((begins.tolist(), ends.tolist(), top, value))
    count = int((ends - begins).sum())
    yield pd.DataFrame({"key": [key[0]], "block": [key[1]], "n": [count], "top": pd.array([top], "Int64"), "value": [value]})


def start_numbered_stream(rows: DataFrame, result_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of (key string, number long, value string) and keep ``result_dir`` current.

    A null value never counts as the highest. A null number is one more number of its key, without a value.
    """
    number = F.coalesce("number", F.lit(-1))
    keyed = rows.select("key", F.floor(number / BLOCK).alias("block"), number.alias("number"), F.when(F.col("number").isNotNull(), F.col("value")).alias("value"))
    changed = keyed.groupBy("key", "block").applyInPandasWithState(_update, RESULT, STATE, "update", GroupStateTimeout.NoTimeout)

    def append(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("batch", F.lit(epoch)).write.mode("append").parquet(result_dir)

    writer = changed.writeStream.outputMode("update").foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_numbered(spark: SparkSession, result_dir: str) -> DataFrame:
    """(key, n, top, value) so far: the count of different numbers, and the highest one that has a value."""
    rows = spark.read.schema(f"{RESULT}, batch int").parquet(result_dir)
    newest = rows.groupBy("key", "block").agg(F.max_by(F.struct("n", "top", "value"), "batch").alias("b"))
    top = F.max_by(F.struct("b.top", "b.value"), "b.top")
    return newest.groupBy("key").agg(F.sum("b.n").alias("n"), top.alias("t")).select("key", "n", "t.top", "t.value")
