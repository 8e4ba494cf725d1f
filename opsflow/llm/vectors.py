"""Find near-duplicate embeddings by lattice hashing.

Each table projects the vectors onto random groups of eight directions and decodes every projection to the
nearest point of the E8 lattice. The points together name a cell. A vector lies in its own cell and also looks
into neighbouring cells, one projection at a time moved to the second-best point. Vectors that meet form
candidate groups, in which the cosine of every pair is computed in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.links import candidate_groups, count_links, name_groups, split_groups
from opsflow.llm.shingles import mix
from opsflow.session import materialize, ship_by_value

ship_by_value(__name__)

MIN_COSINE = 0.95
RECALL = 0.999
SCALE = 4.0
BLOCK_VECTORS = 1024
# Share of unrelated pairs that agree in one projection at SCALE, as measured on random vectors.
AGREE_BY_CHANCE = 0.004


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-numbered points with an even sum (the D8 lattice)."""
    point = np.rint(x)
    rest = x - point
    odd = np.flatnonzero(point.sum(axis=-1) % 2)
    worst = np.abs(rest[odd]).argmax(axis=-1)
    point[odd, worst] += np.where(rest[odd, worst] >= 0, 1.0, -1.0)
    return point


def nearest_lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of eight numbers, the nearest E8 point and the nearest one of the other half of the lattice.

    E8 is D8 together with D8 moved by one half in every direction. Points are returned doubled, as integers.
    """
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(axis=-1) <= ((x - half) ** 2).sum(axis=-1))[:, None]
    return np.rint(2 * np.where(first, whole, half)).astype(np.int64), np.rint(2 * np.where(first, half, whole)).astype(np.int64)


def _cells(unit: np.ndarray, table: int, parts: int) -> np.ndarray:
    """Cells of a table for unit vectors: the home cell, then one neighbour for each part."""
    dim = unit.shape[1]
    rng = np.random.default_rng([dim, table])
    factors = mix(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
    home, other = [], []
    for part in range(parts):
        directions = np.linalg.qr(rng.normal(size=(max(dim, 8), 8)))[0][:dim]
        scaled = unit @ directions * (SCALE * math.sqrt(max(dim, 8) / 8) / math.sqrt(8))
        for points, out in zip(nearest_lattice_points(scaled), (home, other), strict=True):
            out.append(mix((points.astype(np.uint64) * factors).sum(axis=1, dtype=np.uint64) + np.uint64(part + 1)))
    seed = mix(np.array([table * 1_000_003 + dim], dtype=np.uint64))
    all_home = np.sum(home, axis=0, dtype=np.uint64) + seed
    return np.stack([mix(all_home), *(mix(all_home - h + o) for h, o in zip(home, other, strict=True))], axis=1).view(np.int64)


def choose_parts(n_vectors: int) -> int:
    """Projections per cell: enough that a vector meets next to no unrelated ones, however many there are."""
    return max(2, math.ceil(math.log(1000 * max(n_vectors, 1)) / -math.log(AGREE_BY_CHANCE)))


def choose_tables(dim: int, parts: int, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> int:
    """Tables needed to find a pair at ``min_cosine`` with probability ``recall``, from trials on random pairs."""
    rng = np.random.default_rng(dim)
    a, b = rng.normal(size=(2, 4000, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-300)
    b = min_cosine * a + math.sqrt(1 - min_cosine**2) * b
    met = []
    for table in range(8):
        x, y = _cells(a, table, parts), _cells(b, table, parts)
        met.append(((x[:, :1] == y).any(axis=1) | (x == y[:, :1]).any(axis=1)).mean())
    chance = min(max(float(np.mean(met)), 1e-3), 1 - 1e-9)
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - chance)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hash_vectors(vectors: pd.Series, parts: int, tables: dict[int, int]) -> pd.Series:
    """Per vector, ``parts + 1`` cells for each table; the first of them is its home."""
    out = pd.Series([None] * len(vectors), dtype=object)
    for dim, rows in vectors.groupby(vectors.map(len)).groups.items():
        unit = _unit(np.stack(vectors[rows].to_numpy()).astype(np.float64))
        cells = np.concatenate([_cells(unit, t, parts) for t in range(tables[dim])], axis=1)
        for row, found in zip(rows, cells, strict=True):
            out[row] = found
    return out


def _close(vectors: pa.Array, min_cosine: float) -> np.ndarray:
    unit = _unit(np.array(vectors.to_pylist(), dtype=np.float64))
    return unit @ unit.T >= min_cosine


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """One row per vector: id, node, n_links and group_id.

    ``n_links`` is the number of other vectors with a cosine of at least ``min_cosine``; ``group_id`` is the least id that can be
    reached by such links. Vectors that are null, empty or zero, or hold a null, NaN or infinite component, have
    a null node, no links and a group of their own. Vectors of different lengths are never linked.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = materialize(vectors.select(F.col(id_col).alias("id"), F.when(sound, vector).alias("item")).withColumn("node", F.when(F.col("item").isNotNull(), F.xxhash64("item"))))
    items = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("weight"), F.first("item").alias("item"))
    counts = {r["dim"]: r["count"] for r in items.groupBy(F.size("item").alias("dim")).count().collect()}
    parts = choose_parts(sum(counts.values()))
    tables = {dim: choose_tables(dim, parts, min_cosine, recall) for dim in counts}
    look = F.pandas_udf(lambda v: _hash_vectors(v, parts, tables), "array<long>")
    seen = items.select("node", F.posexplode(look("item")).alias("place", "bucket"))
    buckets = materialize(seen.select("bucket", "node", (F.col("place") % (parts + 1) == 0).alias("is_home")))
    groups = split_groups(candidate_groups(buckets), BLOCK_VECTORS)
    members = groups.join(items.withColumnRenamed("node", "n"), F.col("node") == F.col("n")).drop("n")
    return name_groups(rows.select("id", "node"), count_links(members, lambda item: _close(item, min_cosine)))
