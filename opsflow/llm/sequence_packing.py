"""Pack tokenised documents into as few sequences of fixed length as possible, by best-two-fit.

A sequence is filled greedily with the longest pieces that fit. Then its shortest piece gives way to two other
pieces, if these fill the gap more tightly. Only lengths matter for this, and there are no more of them than tokens in a sequence.
So the plan is made from the number of pieces of each length, whatever the size of the corpus: a filling is repeated
as long as there are pieces for it. Each piece then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.llm.tokens import ID_BYTES, TokenIds, read_ranks
from opsflow.session import materialize, scratch_path, ship_by_value

ship_by_value(__name__)
ship_by_value("opsflow.llm.tokens")

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
BATCH_BYTES = 4_000_000
# Ranks within a length stay below this, so that a length and a rank fit one 64-bit number.
_RANKS = 1 << 48


def _closest_pair(left: np.ndarray, gap: int, above: int) -> tuple[int, int] | None:
    """The two available lengths with the greatest sum in (above, gap]; of equal sums the one with the longest piece."""
    lengths = np.flatnonzero(left[: gap + 1])
    if not len(lengths):
        return None
    longest = np.maximum.accumulate(np.where(left[: gap + 1] > 0, np.arange(gap + 1), 0))
    partner = longest[gap - lengths]
    alone = (partner == lengths) & (left[lengths] < 2)
    partner = np.where(alone, longest[np.maximum(partner - 1, 0)], partner)
    total = np.where(partner > 0, lengths + partner, 0)
    best = len(total) - 1 - int(total[::-1].argmax())
    return (int(lengths[best]), int(partner[best])) if total[best] > above else None


def best_two_fit(counts: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings of sequences with ``room`` tokens: (number of sequences filled so, pieces of each length in one of them).

    ``counts`` holds the number of pieces of each length from 1 to ``room``. Every filling uses up a length or is followed by
    one that does, so there are at most about twice as many as lengths.
    """
    left = np.zeros(room + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    fillings = []
    while left.any():
        free, used, gap = left.copy(), np.zeros_like(left), room
        while gap and len(fitting := np.flatnonzero(free[: gap + 1])):
            length = int(fitting[-1])
            taken = min(int(free[length]), gap // length)
            free[length] -= taken
            used[length] += taken
            gap -= taken * length
        if gap and used.sum() > 1:
            shortest = int(np.flatnonzero(used)[0])
            if pair := _closest_pair(free, gap + shortest, shortest):
                used[shortest] -= 1
                for length in pair:
                    used[length] += 1
        lengths = np.flatnonzero(used)
        times = int((left[lengths] // used[lengths]).min())
        left -= times * used
        fillings.append((times, {int(n): int(used[n]) for n in lengths[::-1]}))
    return fillings


def place_table(fillings: list[tuple[int, dict[int, int]]]) -> pd.DataFrame:
    """For each filling and length: the first rank of that length it takes (``key`` with the length), its first sequence, the pieces
    of that length in a sequence and where they begin."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for times, used in fillings:
        offset = 0
        for length, pieces in used.items():
            rank = ranks.get(length, 0)
            rows.append((length * _RANKS + rank, sequence, pieces, offset))
            ranks[length] = rank + times * pieces
            offset += length * pieces
        sequence += times
    return pd.DataFrame(rows, columns=["key", "sequence", "pieces", "offset"]).sort_values("key", ignore_index=True)


def _cut(batches: Iterator[pa.RecordBatch], ranks: dict[bytes, int], room: int) -> Iterator[pa.RecordBatch]:
    """Pieces of the documents, each ended by END_OF_DOCUMENT. If a document needs several, all but the first are full.

    ``task`` and ``nth`` number the pieces of a length: ``nth`` counts those of this task from 0. Their ids are compressed.
    """
    encoder, task, seen = TokenIds(ranks), TaskContext.get().partitionId(), np.zeros(room + 1, dtype=np.int64).tolist()
    types = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "packed_ids": pa.binary(), "task": pa.int32(), "nth": pa.int64()}

    def send(docs: list[int], rows: list[tuple], ids: pa.Array) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(docs)), *columns], ["doc_id", *types])

    for batch in batches:
        docs, rows, size = [], [], 0
        for doc, text in enumerate(batch["text"]):
            ids = encoder.of_text(text.as_py() or "") + END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
            total = len(ids) // ID_BYTES
            starts = [0, *range((total - 1) % room + 1, total, room)]
            for piece, (start, end) in enumerate(zip(starts, [*starts[1:], total], strict=True)):
                docs.append(doc)
                rows.append((piece, start, end - start, pa.compress(ids[start * ID_BYTES : end * ID_BYTES], "zstd", asbytes=True), task, seen[end - start]))
                seen[end - start] += 1
                size += (end - start) * ID_BYTES
                if size >= BATCH_BYTES:
                    yield send(docs, rows, batch["doc_id"])
                    docs, rows, size = [], [], 0
        if rows:
            yield send(docs, rows, batch["doc_id"])


def _place(batches: Iterator[pa.RecordBatch], table: pd.DataFrame) -> Iterator[pa.RecordBatch]:
    """Sequence and offset of pieces by their rank among the pieces of their length, and their ids unpacked."""
    keys, sequences, pieces, offsets = (table[c].to_numpy() for c in ("key", "sequence", "pieces", "offset"))
    for batch in batches:
        length = batch["length"].to_numpy()
        key = length * _RANKS + batch["rank"].to_numpy()
        row = np.searchsorted(keys, key, side="right") - 1
        nth = key - keys[row]
        ids = [pa.decompress(p.as_buffer(), n * ID_BYTES, "zstd", asbytes=True) for p, n in zip(batch["packed_ids"], length.tolist(), strict=True)]
        columns = {c: batch[c] for c in ("doc_id", "piece", "start", "length")}
        columns |= {"ids": pa.array(ids, pa.binary()), "sequence_id": sequences[row] + nth // pieces[row], "offset": offsets[row] + nth % pieces[row] * length}
        yield pa.RecordBatch.from_pydict(columns)


def pack_sequences(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    ``ids`` are the piece's token ids as little-endian unsigned 32-bit numbers; every document ends with the id 0. Only
    documents longer than a sequence are cut, and of their pieces only the first may be shorter than a sequence. ``start`` counts
    the document's ids before the piece, ``offset`` the ids before it in its sequence. A null text is an empty one,
    and repeated rows are packed each time. Other columns of ``docs`` are left out. The pieces are stored once in the
    shared checkpoint folder, so that no text is tokenised twice, and moved once.
    """
    spark = docs.sparkSession
    ranks = read_ranks(tokenizer_file)
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    doc = f"doc_id {own.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long"
    schema = f"{doc}, packed_ids binary, task int, nth long"
    stored = scratch_path(spark, "token-pieces")
    own.mapInArrow(lambda batches: _cut(batches, ranks, sequence_tokens), schema).write.parquet(stored)
    pieces = spark.read.schema(schema).parquet(stored)
    # One row per task and length; their totals, one row per length, make the plan.
    numbers = materialize(pieces.groupBy("task", "length").count())
    counts = {r["length"]: r["n"] for r in numbers.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = place_table(best_two_fit(counts, sequence_tokens))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = numbers.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["task", "length"]).withColumn("rank", F.col("first") + F.col("nth"))
    return ranked.mapInArrow(lambda batches: _place(batches, table), f"{doc}, ids binary, sequence_id long, offset long")
