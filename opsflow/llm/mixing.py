"""Mix sources to target weights that change over the course of training.

Each source has a weight schedule: its share of the tokens at the start and at the end of training,
with a straight line between. The integral of the schedule is the source's weight in the whole mix.
Running token totals within a source, divided by its demand, are turned back through the integrated
schedule into training positions, and the mix is the documents sorted by position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.text import word_count
from opsflow.llm.totals import running_totals


@dataclass(frozen=True)
class Schedule:
    """Weight of a source at the start and at the end of training."""

    start: float
    end: float

    @property
    def weight(self) -> float:
        """Integral over the whole training."""
        return (self.start + self.end) / 2


# Weights 5, 2 and 1, given to the sources in order and then again from the first. Heavy sources
# lead early in training and light ones gain ground towards its end.
SCHEDULES = (Schedule(6.0, 4.0), Schedule(2.0, 2.0), Schedule(0.5, 1.5))
MAX_PASSES = 3


def _by_rank(values: list[float]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col("rank") % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, schedules: tuple[Schedule, ...] = SCHEDULES, max_passes: int = MAX_PASSES) -> DataFrame:
    """Target size of each source, from rows of (source, size).

    All sizes together are shared out by weight. No source is asked for more than ``max_passes`` times
    its own size; what it cannot give is shared among the others by weight until none is above its
    limit. Sources take the schedules in the order of their names by code point, a null name last.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    ranked = by_source.withColumn("rank", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1)
    ranked = ranked.select(
        "source",
        "source_size",
        _by_rank([s.start for s in schedules]).alias("weight_start"),
        _by_rank([s.end for s in schedules]).alias("weight_end"),
        _by_rank([s.weight for s in schedules]).alias("weight"),
        (F.col("source_size") * F.lit(float(max_passes))).alias("limit"),
        F.sum("source_size").over(everything).alias("total"),
    )
    # In order of limit per weight, a source is held to its limit as long as an equal share by weight
    # of what the sources before it leave over would exceed that limit.
    order = everything.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    spent = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    filled = ranked.withColumn("level", (F.col("total") - spent) / weights_left)
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.struct((F.col("limit") / F.col("weight")).alias("at"), "level"))).over(everything)
    target = F.coalesce(F.least("limit", open_level["level"] * F.col("weight")), F.col("limit"))
    return filled.select("source", "source_size", "weight_start", "weight_end", target.alias("target"))


def _position(share: Column) -> Column:
    """The time at which a source's integrated schedule reaches ``share`` of its total."""
    start, end = F.col("weight_start"), F.col("weight_end")
    slope = end - start
    root = F.sqrt(start * start + slope * (start + end) * share)
    return F.when(slope == 0, share).otherwise((root - start) / F.nullif(slope, F.lit(0.0)))


def plan_mix(sized: DataFrame, schedules: tuple[Schedule, ...] = SCHEDULES, max_passes: int = MAX_PASSES) -> DataFrame:
    """How often, and when, each document is used, from rows with ``source``, ``size`` and ``order``.

    ``order`` is a long hash that fixes in which order a source's documents are drawn. Every document
    is used as many times as the target holds whole passes over its source; the first ones in order are
    used once more, until the target is met to within half a document. Other columns are kept. Added:
    source_size, target, taken (size times uses) and positions (one per use, from 0 to 1).

    Documents without words are used like others but add nothing; a source without any words is not
    used. Equal inputs give equal plans.
    """
    targets = source_targets(sized.select("source", "size"), schedules, max_passes).withColumnRenamed("source", "_source")
    placed = running_totals(sized, ["source"], "order", F.col("size"), "before")
    rows = placed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))).otherwise(0).cast("int")
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    once_more = F.when((rest > 0) & (F.col("before") + F.col("size") / 2 <= rest), 1).otherwise(0)
    rows = rows.withColumn("passes", passes).withColumn("uses", F.col("passes") + once_more)
    middle = F.col("before") + F.col("size") / 2
    positions = F.transform(
        F.when(F.col("uses") > 0, F.sequence(F.lit(0), F.col("uses") - 1)).otherwise(F.array().cast("array<int>")),
        lambda use: _position(F.least((use * F.col("source_size") + middle) / F.col("target"), F.lit(1.0))),
    )
    return rows.select(*sized.columns, "source_size", "target", (F.col("size") * F.col("uses")).alias("taken"), positions.alias("positions"))


def sort_mix(planned: DataFrame) -> DataFrame:
    """A plan's rows as the mix itself: one row per use, sorted by ``position`` over all partitions.

    A document that the mix leaves out keeps one row, without a position, ahead of all others.
    """
    uses = planned.select("*", F.explode_outer("positions").alias("position"))
    # The draw order also spreads the documents left out.
    return uses.repartitionByRange("position", "order").sortWithinPartitions("position", "order")


def draw_order(id_col: str, text_col: str, seed: int = 17) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The training mix: the documents' own columns, one row per use, sorted by training position."""
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        draw_order(id_col, text_col).alias("order"),
    )
    return sort_mix(plan_mix(rows)).where("position is not null").select("doc.*")
