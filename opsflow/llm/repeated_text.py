"""Remove passages that occur more than once anywhere in a corpus, byte by byte.

A suffix array would sort all suffixes; to know which strings of a given length repeat, it is enough to sort
those that can. The suffixes at a difference cover, a sparse set of positions in which any two places of the
corpus have a common distance to a member, are sorted first. A string can only repeat if some cover member
inside it does, which settles most of the text. The remaining suffixes are then sorted to the full length.

Both sorts go bucket by bucket: the corpus is stored in chunks, every chunk sends a bucket the sorted keys that
fall into it, and the bucket answers with one bit for each key. A task holds one chunk or one bucket at a time.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from opsflow.llm.shingles import mix, powers
from opsflow.session import materialize, ship_by_value

ship_by_value(__name__)

LENGTH = 200
COVER_ORDER = 11  # a cover of 12 positions in every 133
CHUNK_BYTES = 2_000_000
TASK_BYTES = 32_000_000
KEYS_PER_BUCKET = 2_000_000
COVER_KEY_BYTES = 4  # an accidental match only costs a little time
FULL_KEY_BYTES = 7
_BASE = 0xD6E8FEB86659FD93

Keys = tuple[np.ndarray, np.ndarray]  # positions and the hashes of the strings that start there


def difference_cover(order: int) -> np.ndarray:
    """``order`` + 1 residues whose differences give every residue modulo ``order``**2 + ``order`` + 1, for a prime order.

    The powers of a generator of the field with ``order``**3 elements that lie in a plane form such a set (Singer).
    """
    size = order * order + order + 1
    for seed in range(1, order**3):
        a, b, c = seed % order, seed // order % order, seed // order**2
        x, found = (1, 0, 0), []  # x[k] is the coefficient of the k-th power
        for i in range(size):
            if x[2] == 0:
                found.append(i)
            x = (x[2] * c % order, (x[0] + x[2] * b) % order, (x[1] + x[2] * a) % order)
        if len(found) == order + 1 and len({(p - q) % size for p in found for q in found}) == size:
            return np.array(found)
    raise ValueError(f"{order} is not a prime")


COVER = difference_cover(COVER_ORDER)
PERIOD = COVER_ORDER * (COVER_ORDER + 1) + 1


def _hashes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * powers(_BASE, len(data)), dtype=np.uint64)])
    return mix((sums[at + length] - sums[at]) * powers(pow(_BASE, -1, 2**64), len(data) + 1)[at])


def _room(ends: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bytes from each position to the end of its text."""
    return ends[np.searchsorted(ends, at, side="right")] - at


def cover_keys(data: np.ndarray, ends: np.ndarray, length: int) -> Keys:
    """The suffixes at the difference cover, to the length that any repeated string leaves after a cover member."""
    at = (np.arange(0, len(data), PERIOD)[:, None] + COVER).ravel()
    at = at[at < len(data)]
    at = at[_room(ends, at) > length - PERIOD]
    return at, _hashes(data, at, length - PERIOD + 1)


def full_keys(data: np.ndarray, ends: np.ndarray, length: int, repeated: np.ndarray) -> Keys:
    """The suffixes to the full length from which a repeated cover member can be reached."""
    steps = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(steps, np.maximum(repeated - PERIOD + 1, 0), 1)
    np.add.at(steps, repeated + 1, -1)
    at = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
    at = at[_room(ends, at) >= length]
    return at, _hashes(data, at, length)


def _chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect consecutive texts into chunks."""
    part, n, ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

    def flush() -> pa.RecordBatch:
        row = [[(part << 32) + n], [[len(t) for t in texts]], [b"".join(texts)]]
        return pa.RecordBatch.from_arrays([pa.array(row[0]), pa.array([ids], pa.list_(id_type)), pa.array(row[1], pa.list_(pa.int64())), pa.array(row[2], pa.binary())], ["chunk", "ids", "sizes", "data"])

    id_type = pa.int64()
    for batch in batches:
        id_type = batch["id"].type
        for i, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
            data = (text.as_py() or "").encode()
            if ids and size + len(data) > CHUNK_BYTES:
                yield flush()
                n, ids, texts, size = n + 1, [], [], 0
            ids.append(i)
            texts.append(data)
            size += len(data)
    if ids:
        yield flush()


class _Sorted:
    """The distinct keys of a chunk in order, cut at the borders of the buckets."""

    def __init__(self, keys: Keys, bits: int) -> None:
        self.at = keys[0]
        self.keys, self.place, self.uses = np.unique(keys[1], return_inverse=True, return_counts=True)
        borders = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
        self.cuts = np.concatenate([[0], np.searchsorted(self.keys, borders), [len(self.keys)]])

    def repeated(self, answers: list[dict] | None) -> np.ndarray:
        """Positions whose key occurs again in the chunk or, by the buckets' answers, in another one."""
        again = self.uses > 1
        for answer in answers or []:
            a, b = self.cuts[answer["bucket"]], self.cuts[answer["bucket"] + 1]
            again[a:b] |= np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=b - a).astype(bool)
        return self.at[again[self.place]]


def _texts(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row["data"], np.uint8), np.cumsum(row["sizes"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _send(batches: Iterator[pa.RecordBatch], keys_of: Callable[[dict], _Sorted], bits: int, width: int) -> Iterator[pa.RecordBatch]:
    """For each chunk and bucket, the chunk's keys without the bits that the bucket stands for.

    All first bytes come first, then all second ones and so on: the keys are sorted, so these shrink well.
    """
    for row in _rows(batches):
        found = keys_of(row)
        data = (found.keys << np.uint64(bits)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, :width]
        filled = np.flatnonzero(np.diff(found.cuts))
        parts = [data[found.cuts[b] : found.cuts[b + 1]].T.tobytes() for b in filled]
        yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int32()), pa.array([row["chunk"]] * len(filled), pa.int64()), pa.array(parts, pa.binary())], ["bucket", "chunk", "keys"])


def _answer(table: pa.Table, width: int) -> pa.Table:
    """Sort a bucket and tell each chunk which of its keys another chunk has too."""
    parts = [np.frombuffer(x, np.uint8).reshape(width, -1).T for x in table["keys"].to_pylist()]
    padded = np.zeros((sum(map(len, parts)), 8), np.uint8)
    padded[:, :width] = np.concatenate(parts)
    keys = padded.view(">u8").ravel().astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    bits = [np.packbits(x).tobytes() for x in np.split(again, np.cumsum([len(p) for p in parts])[:-1])]
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "bits": pa.array(bits, pa.binary())})


def _find_cover(row: dict, length: int, bits: int) -> _Sorted:
    return _Sorted(cover_keys(*_texts(row), length), bits)


def _find_full(row: dict, length: int, cover_bits: int, bits: int) -> _Sorted:
    cover = _find_cover(row, length, cover_bits).repeated(row["cover"])
    return _Sorted(full_keys(*_texts(row), length, cover), bits)


def _remove(batches: Iterator[pa.RecordBatch], keys_of: Callable[[dict], _Sorted], length: int, id_type: pa.DataType, with_text: bool) -> Iterator[pa.RecordBatch]:
    """What is left of each text once every byte of a repeated string is gone."""
    for row in _rows(batches):
        data, ends = _texts(row)
        steps = np.zeros(len(data) + 1, dtype=np.int32)
        at = keys_of(row).repeated(row["full"])
        np.add.at(steps, at, 1)
        np.add.at(steps, at + length, -1)
        gone = np.cumsum(steps[:-1]) > 0
        out, digests = [], []
        for begin, end in zip(ends - row["sizes"], ends, strict=True):
            lost = gone[begin:end]
            runs = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
            kept = data[begin:end][~lost].tobytes()
            digests.append(hashlib.sha256(kept).hexdigest())
            out.append((int(end - begin), int(lost.sum()), runs, kept if with_text else None))
        columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(row["ids"], id_type), *columns, pa.array(digests)], ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans, kept and kept_sha256.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else in the texts, the same text
    included; strings may overlap but never cross texts. ``kept`` has the remaining UTF-8 bytes, which may end
    inside a character, and is left out unless ``with_text``. Null and empty texts have no bytes. All copies of a
    text are treated alike: none is spared.
    """
    if length <= PERIOD:
        raise ValueError(f"repeated strings must be longer than {PERIOD} bytes")
    spark = docs.sparkSession
    id_type = docs.select(F.col(id_col).alias("id")).schema["id"].dataType
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    schema = T.StructType([T.StructField("chunk", T.LongType()), T.StructField("ids", T.ArrayType(id_type)), T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("data", T.BinaryType())])
    table = f"repeated_text_{uuid.uuid4().hex}"
    # Bucketed by chunk, the texts stay where they are when answers are joined to them.
    source.mapInArrow(_chunk, schema).write.format("parquet").option("compression", "zstd").bucketBy(max(8, math.ceil(total / TASK_BYTES)), "chunk").saveAsTable(table)
    try:
        chunks = spark.table(table)
        cover_bits = max(4, math.ceil(math.log2(max(1, total * len(COVER) / PERIOD / KEYS_PER_BUCKET))))
        bits = max(4, math.ceil(math.log2(max(1, total / 4 / KEYS_PER_BUCKET))))

        def ask(rows: DataFrame, keys_of: Callable[[dict], _Sorted], bits: int, width: int, name: str) -> DataFrame:
            sent = rows.mapInArrow(partial(_send, keys_of=keys_of, bits=bits, width=width), "bucket int, chunk long, keys binary")
            answers = sent.groupBy("bucket").applyInArrow(lambda t: _answer(t, width), "chunk long, bucket int, bits binary")
            return materialize(answers.groupBy(F.col("chunk").alias(f"{name}_chunk")).agg(F.collect_list(F.struct("bucket", "bits")).alias(name)))

        def tell(rows: DataFrame, answers: DataFrame, name: str) -> DataFrame:
            return rows.join(answers.hint("merge"), F.col("chunk") == F.col(f"{name}_chunk"), "left").drop(f"{name}_chunk")

        cover = ask(chunks, partial(_find_cover, length=length, bits=cover_bits), cover_bits, COVER_KEY_BYTES, "cover")
        marked = tell(chunks, cover, "cover")
        find_full = partial(_find_full, length=length, cover_bits=cover_bits, bits=bits)
        full = ask(marked, find_full, bits, FULL_KEY_BYTES, "full")
        out = T.StructType([T.StructField("id", id_type), *T._parse_datatype_string("n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string").fields])
        result = tell(marked, full, "full").mapInArrow(partial(_remove, keys_of=find_full, length=length, id_type=to_arrow_type(id_type), with_text=with_text), out)
        return materialize(result if with_text else result.drop("kept"))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
