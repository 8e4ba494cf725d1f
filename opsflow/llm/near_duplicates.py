"""Join documents whose sets of word shingles are alike (Jaccard similarity), and group them.

MinHash signatures are cut into bands, chosen so that a pair at the threshold shares a band with the wanted
probability. Only band hashes are shuffled. Documents that share a band form candidate groups, and every
pair in a group is verified on the full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.links import candidate_groups, count_links, name_groups, split_groups
from opsflow.llm.shingles import mix, shingle_chunks
from opsflow.session import materialize, ship_by_value

ship_by_value(__name__)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 256
BLOCK_DOCS = 256


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest rows, hence fewest false candidates, that reach the recall within ``max_hashes``."""
    for rows in range(64, 0, -1):
        chance = similarity**rows
        bands = 1 if chance >= recall else math.ceil(math.log(1 - recall) / math.log(1 - chance))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("the recall can't be reached with so few hashes")


def _bands(texts: pd.Series, bands: int, rows: int, words: int) -> pd.Series:
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    out = []
    for hashes, ends in shingle_chunks(texts.tolist(), words):
        begins = np.concatenate([[0], ends[:-1]])
        some = ends > begins
        keys = np.zeros((some.sum(), bands), dtype=np.uint64)
        for k, factor in enumerate(factors if some.any() else []):
            least = np.minimum.reduceat((hashes ^ factor) * factor, begins[some])
            keys[:, k // rows] = mix(keys[:, k // rows] + least + np.uint64(k + 1))
        signed = iter(keys.view(np.int64))
        out += [next(signed) if x else np.zeros(0, np.int64) for x in some]
    return pd.Series(out)


def _alike(texts: pa.Array, similarity: float, words: int) -> np.ndarray:
    """Which pairs of texts have a Jaccard similarity of at least ``similarity``."""
    sets = []
    for hashes, ends in shingle_chunks(texts.to_pylist(), words):
        sets += [np.unique(x) for x in np.split(hashes, ends[:-1])]
    n, size = len(sets), np.array([len(x) for x in sets], dtype=np.float64)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), size.astype(int))
    shared = uses[column] > 1  # only shingles of several texts add to what two texts have in common
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    common, width = np.zeros((n, n)), 8192
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        has = np.zeros((n, width), dtype=np.float32)
        has[row[a:b], column[a:b] - low] = 1
        common += has @ has.T
    return common + 1e-9 >= similarity * (size[:, None] + size[None, :] - common)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    words: int = SHINGLE_WORDS,
    recall: float = RECALL,
) -> DataFrame:
    """One row per document: id, node (hash of its text), n_links, group_id and component.

    ``n_links`` is the number of other documents at least ``similarity`` alike, copies included; ``group_id`` is the
    least id that can be reached from the document by such links, and ``component`` tells groups apart where ids repeat. A text of fewer than ``words`` words is one
    shingle. Null texts and texts without words have a null node, no links and a group of their own.
    """
    bands, rows = choose_bands(similarity, recall)
    sign = F.pandas_udf(lambda texts: _bands(texts, bands, rows, words), "array<long>")
    text = F.col(text_col)
    signed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash"), sign(text).alias("bands"))
    signed = materialize(signed.select("id", F.when(F.size("bands") > 0, F.col("hash")).alias("node"), "bands"))
    texts = signed.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("weight"), F.first("bands").alias("bands"))
    buckets = texts.select("node", F.explode("bands").alias("bucket"), F.lit(True).alias("is_home"))
    groups = split_groups(candidate_groups(buckets), BLOCK_DOCS)
    chosen = groups.join(texts.select(F.col("node").alias("n"), F.col("id").alias("one_id"), "weight"), F.col("node") == F.col("n"))
    items = docs.select(F.col(id_col).alias("item_id"), text.alias("item"), F.xxhash64(text).alias("hash"))
    members = chosen.join(items, (F.col("node") == F.col("hash")) & F.col("one_id").eqNullSafe(F.col("item_id"))).select(*groups.columns, "weight", "item")
    links = count_links(members, lambda item: _alike(item, similarity, words))
    return name_groups(signed.select("id", "node"), links)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the least id.

    Documents without words are no duplicates and all stay; of rows that repeat both id and text one stays.
    """
    found = near_duplicates(docs, id_col, text_col)
    # One row, and so one text, for the least id of each group. An id that repeats may belong to several groups.
    first = found.where("node is not null and id <=> group_id").groupBy("component").agg(F.min("id").alias("id"), F.min("node").alias("node"))
    text = F.col(text_col)
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_key"), F.xxhash64(text).alias("hash"), text.rlike(r"[^\x20\x09-\x0D]").alias("has_words"))
    kept = rows.where("has_words").join(first, F.col("doc_key").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("node")))
    one_each = kept.groupBy("doc_key", "hash").agg(F.first("doc").alias("doc"))
    wordless = rows.where("not coalesce(has_words, false)")
    return one_each.select("doc.*").union(wordless.select("doc.*"))
