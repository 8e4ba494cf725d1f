"""Mine hard negatives: rows of another label that score almost as high with an anchor as its positives do.

All rows are indexed by an inverted multi-index. Each half of the vectors has a codebook of its own, and a pair of codes names a
cell. For an anchor, a half's codes are ordered by the highest score any row under them can reach: the score of the
centre, plus the radius times the anchor's length. A heap walks the pairs of codes by the sum of both bounds. The
search stops as soon as no unseen cell can hold a row for the anchor's windows, so results are exact.

The rows are dealt into blocks by cell, and every anchor is searched for in every block. Blocks and groups of anchors have
a bounded size, and only the best few rows of a block leave it.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.fixed_point import keep_main_length, to_matrix
from opsflow.session import materialize, ship_by_value

ship_by_value(__name__)
ship_by_value("opsflow.llm.fixed_point")

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share, in percent, of the positive and at most as much as it.
LEAST_PERCENT = 80
CODES = 16
# The codebooks are fitted on at most this many rows; they decide on speed, not on results.
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 262_144
GROUP_ANCHORS = 65_536
# Rows are scored together once this many have been gathered from cells.
SCORED_ROWS = 2048
# Whole numbers up to here are exact as doubles, and so are all scores of vectors that are shorter than its root.
EXACT = 2.0**53


def fit_codebook(points: np.ndarray, codes: int = CODES, steps: int = 8) -> np.ndarray:
    """Centres of the points by k-means, from evenly spaced points at first."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(steps):
        code = nearest_code(points, centres)
        size = np.bincount(code, minlength=len(centres))
        sums = np.stack([np.bincount(code, weights=column, minlength=len(centres)) for column in points.T], axis=1)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


def nearest_code(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


class MultiIndex:
    """The rows of a block by cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, codebooks: list[np.ndarray]):
        self.half = vectors.shape[1] // 2
        self.codebooks, self.radii, codes = codebooks, [], []
        for part, centres in zip((vectors[:, : self.half], vectors[:, self.half :]), codebooks, strict=True):
            code = nearest_code(part, centres)
            radius = np.full(len(centres), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(part - centres[code], axis=1))
            self.radii.append(radius)
            codes.append(code)
        cell = codes[0] * len(codebooks[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.vectors, self.ids, self.labels = vectors[order], ids[order], labels[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(codebooks[0]) * len(codebooks[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """(bound, rows) of the cells that hold rows, by falling bound on the score of their rows and of all later ones."""
        orders, bounds = [], []
        for part, centres, radii in zip((anchor[: self.half], anchor[self.half :]), self.codebooks, self.radii, strict=True):
            bound = centres @ part + np.linalg.norm(part) * np.where(radii >= 0, radii, 0)
            used = np.flatnonzero(radii >= 0)
            orders.append(used[np.argsort(-bound[used])].tolist())
            bounds.append(bound[orders[-1]].tolist())
        # Each pair of places is reached from one other only: along the first half while the second is at its start.
        heap = [(-bounds[0][0] - bounds[1][0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(orders[0]):
                heapq.heappush(heap, (-bounds[0][i + 1] - bounds[1][0], i + 1, 0))
            if j + 1 < len(orders[1]):
                heapq.heappush(heap, (-bounds[0][i] - bounds[1][j + 1], i, j + 1))
            cell = orders[0][i] * len(self.codebooks[1]) + orders[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                # Bounds are rounded, scores are whole.
                yield -bound + 0.5, np.arange(self.starts[cell], self.starts[cell + 1])

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[float, float]], n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest, highest score), the scores and ids of the first ``n`` rows of ``allowed`` in it, by falling score,
        then by id."""
        found = [(np.empty(0), self.ids[:0]) for _ in windows]
        open_windows, waiting = set(range(len(windows))), []

        def score() -> None:
            rows = np.concatenate(waiting)
            waiting.clear()
            rows = rows[allowed[rows]]
            scores = self.vectors[rows] @ anchor
            for w in open_windows:
                low, high = windows[w]
                inside = (scores >= low) & (scores <= high)
                if inside.any():
                    s, i = np.concatenate([found[w][0], scores[inside]]), np.concatenate([found[w][1], self.ids[rows[inside]]])
                    best = np.lexsort([i, -s])[:n]
                    found[w] = s[best], i[best]

        for bound, rows in self.cells(anchor):
            certain = {w for w in open_windows if bound < windows[w][0] or len(found[w][0]) == n and bound < found[w][0][-1]}
            if certain:
                if waiting:
                    score()
                open_windows -= certain
                if not open_windows:
                    break
            waiting.append(rows)
            if sum(map(len, waiting)) >= SCORED_ROWS:
                score()
        if waiting:
            score()
        return found


def _search_blocks(anchors: DataFrame, blocks: DataFrame, n_blocks: int, n_anchors: int, length: int, codebooks: list[np.ndarray], positives: bool) -> DataFrame:
    """Best rows of every block for every anchor and window.

    The windows of an anchor come as arrays ``positive_id`` and ``positive_score``; without them, rows of its own label are sought.
    """
    groups = -(-n_anchors // GROUP_ANCHORS)
    number = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    left = anchors.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(max(groups, 1))).cast("int")).withColumn("block", number(n_blocks))
    # Names of their own, since both sides come from the same table.
    right = blocks.select(F.col("block").alias("row_block"), F.col("id").alias("row_id"), F.col("label").alias("row_label"), F.col("item").alias("row_item"), number(groups).alias("row_group"))

    def search(wanted: pa.Table, rows: pa.Table) -> pa.Table:
        out: dict[str, list] = {"anchor_id": [], "positive_id": [], "positive_score": [], "id": [], "score": []}
        if wanted.num_rows and rows.num_rows:
            index = MultiIndex(rows["row_id"].to_numpy(), rows["row_label"].to_numpy(), to_matrix(rows["row_item"].combine_chunks(), length), codebooks)
            vectors = to_matrix(wanted["item"].combine_chunks(), length)
            same = {label: index.labels == label for label in set(wanted["label"].to_pylist())}
            aims = zip(wanted["positive_id"].to_pylist(), wanted["positive_score"].to_pylist(), strict=True) if not positives else [([None], [None])] * len(vectors)
            for anchor, label, vector, (ids, scores) in zip(wanted["id"].to_pylist(), wanted["label"].to_pylist(), vectors, aims, strict=True):
                if positives:
                    found = index.search(vector, same[label] & (index.ids != anchor), [(-np.inf, np.inf)], POSITIVES)
                else:
                    found = index.search(vector, ~same[label], [(LEAST_PERCENT * s / 100, s) for s in scores], NEGATIVES)
                for i, s, (best, rows_found) in zip(ids, scores, found, strict=True):
                    out["anchor_id"] += [anchor] * len(best)
                    out["positive_id"] += [i] * len(best)
                    out["positive_score"] += [s] * len(best)
                    out["id"] += rows_found.tolist()
                    out["score"] += best.astype(np.int64).tolist()
        return pa.table({k: pa.array(v, pa.int64()) for k, v in out.items()})

    schema = "anchor_id long, positive_id long, positive_score long, id long, score long"
    return left.groupBy("block", "group").cogroup(right.groupBy("row_block", "row_group")).applyInArrow(search, schema)


def _first(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` rows of each key with the highest score, ties by smaller id, with their ``rank`` from 1. A key has a few rows per block."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per anchor, positive and negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vector_col`` holds whole numbers and ``is_anchor`` is an SQL condition on the columns of ``vectors``. A row's score is its
    inner product with the anchor. The anchor's ``POSITIVES`` best other rows of its label are its positives; for each,
    the ``NEGATIVES`` best rows of other labels are sought that score no more than it and at least ``LEAST_PERCENT`` of that. Equal
    scores are ordered by id. Rows with a null id, label or vector take no part, nor do vectors of another length than most or
    so long that scores would not be exact (a squared length of 2**53 or more). A positive without negatives has no rows.
    """
    item = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), item.alias("item"), F.expr(is_anchor).alias("is_anchor"))
    exact = F.aggregate("item", F.lit(0.0), lambda acc, x: acc + x * x) < EXACT
    rows, length = keep_main_length(materialize(rows.where("id is not null and label is not null and item is not null").where(exact)), "item")
    sample = [r["item"] for r in rows.orderBy(F.xxhash64("item"), "id").select("item").limit(SAMPLE_ROWS).collect()]
    points = np.array(sample, dtype=np.float64).reshape(len(sample), length)
    codebooks = [fit_codebook(half) if len(sample) else half for half in (points[:, : length // 2], points[:, length // 2 :])]

    def cell(items: pd.Series) -> pd.Series:
        x = np.stack(items.to_numpy())
        first, second = (nearest_code(half, centres) for half, centres in zip((x[:, : length // 2], x[:, length // 2 :]), codebooks, strict=True))
        return pd.Series(first * len(codebooks[1]) + second)

    count = rows.count()
    # At least a block for each core; no more rows in a block than a task can hold.
    n_blocks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // BLOCK_ROWS))
    near = rows.withColumn("cell", F.pandas_udf(cell, "long")("item")).repartitionByRange(n_blocks, "cell", F.xxhash64("id"))
    blocks = materialize(near.select(F.spark_partition_id().alias("block"), "id", "label", "item"))
    anchors = materialize(rows.where("is_anchor").select("id", "label", "item"))
    n_anchors = anchors.count()

    best = _first(_search_blocks(anchors, blocks, n_blocks, n_anchors, length, codebooks, positives=True), ["anchor_id"], POSITIVES)
    windows = best.groupBy("anchor_id").agg(F.collect_list("id").alias("positive_id"), F.collect_list("score").alias("positive_score"))
    aimed = materialize(anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id"))
    found = _search_blocks(aimed, blocks, n_blocks, n_anchors, length, codebooks, positives=False)
    return _first(found, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
