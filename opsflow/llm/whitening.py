"""Whiten embeddings: uncorrelated components of unit variance, by a distributed QR factorisation.

The centred vectors X are too many for one machine, but X = QR with a small triangular R. Each pass adds up the Gram
matrix of the rows in parallel, takes its Cholesky factor, and the next pass divides the rows by that factor through
triangular solves, which brings them closer to orthogonal. A small shift of the diagonal keeps the factorisation possible
where columns are nearly dependent; further passes undo it. The composed factors form R, whose singular value
decomposition gives the principal components without ever squaring the condition of the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.fixed_point import keep_main_length, to_matrix
from opsflow.session import materialize, ship_by_value

ship_by_value(__name__)
ship_by_value("opsflow.llm.fixed_point")

COMPONENTS = 8
# Rows count as orthogonal once every eigenvalue of their Gram matrix is this close to 1 (or to 0, for lost directions).
TOLERANCE = 1e-9
# Singular values below this share of the greatest are rounding errors of a direction without variance.
NO_VARIANCE = 1e-12


def add_up_matrices(rows: DataFrame, make: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """Sum of the matrices that ``make`` returns for batches of ``rows``; None without rows.

    Every task sends its sum row by row, and each row is added up by one task, so only one matrix reaches the driver.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = make(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(total)), pa.int32()), "values": pa.array(list(total), pa.list_(pa.float64()))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, values in zip(batch["row"].to_pylist(), batch["values"], strict=True):
                totals[row] = totals.get(row, 0.0) + values.values.to_numpy()
        if totals:
            yield pa.RecordBatch.from_pydict({"row": pa.array(list(totals), pa.int32()), "values": pa.array(list(totals.values()), pa.list_(pa.float64()))})

    schema = "row int, values array<double>"
    found = rows.mapInArrow(partial, schema).repartition("row").mapInArrow(add, schema).collect()
    return np.array([r["values"] for r in sorted(found, key=lambda r: r["row"])]) if found else None


def compose_factors(gram_of: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """A matrix R with R'R = X'X, from Gram matrices of X divided by the factors so far, which ``gram_of`` adds up."""
    factors: list[np.ndarray] = []
    while True:
        gram = gram_of(factors)
        values, directions = np.linalg.eigh(gram)
        settled = np.minimum(np.abs(values), np.abs(values - 1)).max() < TOLERANCE
        if np.trace(gram) == 0 or factors and settled or len(factors) == 8:
            break
        shift = 100 * len(gram) * np.finfo(float).eps * np.trace(gram)
        factors.append(np.linalg.cholesky(gram + shift * np.eye(len(gram))).T)
    # The last factor is the root of the Gram matrix, which exists also where a direction has no variance.
    whole = np.sqrt(np.maximum(values, 0))[:, None] * directions.T
    for factor in reversed(factors):
        whole = whole @ factor
    return whole


def whiten_vectors(vectors: DataFrame, id_col: str, vector_col: str, components: int = COMPONENTS) -> DataFrame:
    """One row per vector: id, n, deviation, whitened, explained, identity_error.

    ``vector_col`` holds whole numbers without nulls (see :func:`fixed_point.to_fixed_point`). ``n`` is the number of vectors, S
    their sum and ``deviation`` the exact sum of (n * x - S)^2 over the entries x of a vector. ``whitened`` holds its
    values on the first ``components`` principal components, by falling variance, each divided by the standard deviation;
    ``explained`` their shares of the variance, and ``identity_error`` the largest difference between the covariance of
    all whitened vectors and the identity. A component without variance has a null value. Only vectors of the
    most frequent length take part. Equal ids and equal vectors each count.
    """
    rows = materialize(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("item")))
    rows, length = keep_main_length(rows, "item")
    places = F.posexplode("item").alias("place", "value")
    sums = {r["place"]: (int(r["total"]), r["n"]) for r in rows.select(places).groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total"), F.count("*").alias("n")).collect()}
    n = sums[0][1] if sums else 0
    total = [sums[place][0] for place in range(length)]
    # Whole part and rest of the means: x minus the whole part is exact.
    whole = np.array([t // n for t in total], dtype=np.float64)
    rest = np.array([t % n / n for t in total])

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return to_matrix(batch["item"], length) - whole - rest

    def gram_of(factors: list[np.ndarray]) -> np.ndarray:
        def gram(batch: pa.RecordBatch) -> np.ndarray:
            x = centred(batch)
            for factor in factors:
                x = np.linalg.solve(factor.T, x.T).T
            return x.T @ x

        found = add_up_matrices(rows.select("item"), gram)
        return np.zeros((1, 1)) if found is None else found

    _, spread, directions = np.linalg.svd(compose_factors(gram_of))
    varied = spread > NO_VARIANCE * spread[0]
    components = min(components, length)
    kept = int(varied[:components].sum())
    explained = (spread**2 / max((spread**2).sum(), np.finfo(float).tiny))[:components]
    # Largest entry positive, so that reruns agree on the signs.
    directions = directions[:kept]
    directions = directions * np.sign(np.take_along_axis(directions, np.abs(directions).argmax(axis=1)[:, None], axis=1))
    project = (directions / spread[:kept, None]).T * np.sqrt(n)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        white = np.column_stack([np.ones(batch.num_rows), centred(batch) @ project])
        return white.T @ white

    error = 0.0
    if kept:
        mean = (second := add_up_matrices(rows.select("item"), moments) / n)[0, 1:]
        error = float(np.abs(second[1:, 1:] - np.outer(mean, mean) - np.eye(kept)).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (centred(batch) @ project).tolist()
            values = pa.array([row + [None] * (components - kept) for row in white], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["deviation"], values], ["id", "deviation", "whitened"])

    gaps = F.zip_with("item", F.array(*[F.lit(t).cast("decimal(38,0)") for t in total]), lambda x, s: (x.cast("decimal(19,0)") * F.lit(n) - s).cast("decimal(19,0)"))
    deviation = F.aggregate(gaps, F.lit(0).cast("decimal(38,0)"), lambda acc, gap: (acc + gap * gap).cast("decimal(38,0)"))
    id_type = rows.schema["id"].dataType.simpleString()
    white = rows.select("id", deviation.alias("deviation"), "item").mapInArrow(whiten, f"id {id_type}, deviation decimal(38,0), whitened array<double>")
    return white.select(
        "id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*[F.lit(float(e)) for e in explained]).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
