"""Pack documents into training batches of similar length, with as little padding as possible.

Texts are cut into pieces of at most ``max_tokens`` words. The histogram of all piece lengths has at
most ``max_tokens`` entries; dynamic programming over it chooses the length buckets whose padding is
smallest. Within a bucket, every batch holds as many pieces as fit the token budget when padded.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.text import SPACE, word_count
from opsflow.llm.totals import running_totals

MAX_TOKENS = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536


def best_buckets(histogram: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` length buckets that give the least padding in all.

    ``histogram`` maps lengths to counts. Bounds are lengths that occur, so the last is the longest.
    """
    if not histogram:
        return []
    lengths = np.array(sorted(histogram), dtype=np.float64)
    counts = np.array([histogram[int(n)] for n in lengths], dtype=np.float64)
    rows = np.concatenate([[0.0], np.cumsum(counts)])
    words = np.concatenate([[0.0], np.cumsum(counts * lengths)])
    # cost[i, j]: padding of a bucket that holds lengths i to j, padded to length j.
    cost = lengths[None, :] * (rows[None, 1:] - rows[:-1, None]) - (words[None, 1:] - words[:-1, None])
    cost[np.tril_indices(len(lengths), -1)] = np.inf
    best = cost[0]
    cuts = []
    for _ in range(min(buckets, len(lengths)) - 1):
        total = np.concatenate([[np.inf], best[:-1]])[:, None] + cost
        total[0] = cost[0]
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    bounds, end = [], len(lengths) - 1
    for cut in [*reversed(cuts), None]:
        bounds.append(int(lengths[end]))
        if cut is None or cut[end] == 0:
            break
        end = int(cut[end]) - 1
    return bounds[::-1]


def text_pieces(text: Column, max_tokens: int = MAX_TOKENS) -> Column:
    """The text cut into pieces of at most ``max_tokens`` words. Joined, they give the text again."""
    return F.regexp_extract_all(text, F.lit(f"[{SPACE}]*+(?:[^{SPACE}]++[{SPACE}]*+){{1,{max_tokens}}}+"), F.lit(0))


def stored_order(docs: DataFrame, name: str) -> DataFrame:
    """``docs``, read from Parquet files that were written in order, with their place in that order as a long column spread
    evenly over its range. Rows that don't come straight from files have no such order and get a random one."""
    try:
        placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return docs.withColumn(name, F.xxhash64(*docs.columns))
    # One row per file.
    files = placed.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    ahead = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(F.col("_file").alias("_of"), F.coalesce(F.sum("_rows").over(ahead), F.lit(0)).alias("_before"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    share = (F.col("_before") + F.col("_row") + 0.5) / F.col("_all")
    return placed.join(F.broadcast(files), F.col("_file") == F.col("_of")).withColumn(name, ((share - 0.5) * (2.0**64 - 2**22)).cast("long")).select(*docs.columns, name)


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = MAX_TOKENS,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    order_col: str | None = None,
) -> DataFrame:
    """One row per piece: doc_id, piece_no, text, n_tokens, bucket_tokens, batch_no, slot, padding.

    A batch is known by (bucket_tokens, batch_no); its pieces have slots from 0, and its padded size is at
    most ``batch_tokens``. Only the last batch of a bucket may hold fewer pieces than fit. A document
    without words gets one row with n_tokens 0 and no batch, so that no document disappears. Repeated
    documents are packed each time they occur. Other columns of ``docs`` are left out. The batches of a bucket follow
    ``order_col``, a long column spread evenly over its range (see :func:`stored_order`), or else a hash.
    """
    if batch_tokens < max_tokens:
        raise ValueError("a batch must have room for the longest piece")
    order = F.xxhash64(id_col, text_col) if order_col is None else F.col(order_col)
    cut = docs.select(F.col(id_col).alias("doc_id"), order.alias("order"), F.posexplode_outer(text_pieces(F.col(text_col), max_tokens)).alias("piece_no", "text"))
    pieces = cut.select("doc_id", "order", F.coalesce("piece_no", F.lit(0)).alias("piece_no"), "text", word_count(F.col("text")).alias("n_tokens"))
    # At most max_tokens + 1 rows, whatever the size of the corpus.
    histogram = {r["n_tokens"]: r["count"] for r in pieces.groupBy("n_tokens").count().collect() if r["n_tokens"]}
    bounds = best_buckets(histogram, buckets)
    bucket = F.lit(None).cast("long")
    for bound in reversed(bounds):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(bucket)
    placed = pieces.withColumn("bucket_tokens", F.when(F.col("n_tokens") > 0, bucket))
    # Pieces of a document follow each other: one step in order is next to nothing.
    placed = placed.withColumn("order", F.col("order").bitwiseAND(F.lit(~((1 << 20) - 1))) + F.col("piece_no"))
    placed = running_totals(placed, ["bucket_tokens"], "order", F.lit(1), "rank")
    room = F.floor(F.lit(batch_tokens) / F.col("bucket_tokens"))
    return placed.select(
        "doc_id",
        "piece_no",
        "text",
        "n_tokens",
        "bucket_tokens",
        F.floor(F.col("rank") / room).alias("batch_no"),
        F.when(room.isNotNull(), F.col("rank") % room).alias("slot"),
        (F.col("bucket_tokens") - F.col("n_tokens")).alias("padding"),
    )
