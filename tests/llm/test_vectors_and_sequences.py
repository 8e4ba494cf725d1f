"""Whitening, hard negatives and sequence packing against plain versions, on whole tables and on small made-up rows."""

import math
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from opsflow.llm import hard_negatives, queries, sequence_packing, whitening
from opsflow.llm.tokens import TokenIds, read_ranks

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _usable(vector):
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_white_vectors_equal_the_eigenvectors_of_the_covariance(spark, data_root, tables):
    path = os.path.join(data_root, tables)
    source = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()}
    x = {i: [math.floor(1024 * c) + 100_000 for c in v] for i, v in source.items() if _usable(v)}
    matrix = np.array(list(x.values()), dtype=np.int64)
    n, total = len(matrix), matrix.sum(axis=0)
    centred = matrix - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    got = defaultdict(dict)
    for r in queries.white_vectors(spark, path).collect():
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == int(((n * np.array(x[r["vec_id"]]) - total) ** 2).sum())
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
        got[r["component"]][r["vec_id"]] = r["whitened"]
    assert sorted(got) == list(range(1, 9))
    for component, white in got.items():
        want = centred @ directions[:, -component] / np.sqrt(values[-component])
        have = np.array([white[i] for i in x])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-6


def test_white_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [5, 7, 1]), (1, [5, 9, 3]), (2, [5, 8, 2]), (3, [1])], "id long, x array<long>")
    rows = whitening.whiten_vectors(same, "id", "x").collect()
    assert len(rows) == 3  # the vector of another length takes no part
    for r in rows:
        assert r["whitened"][1:] == [None, None] and r["explained"][0] == pytest.approx(1)
    assert whitening.whiten_vectors(same.where("id = 2"), "id", "x").first()["whitened"] == [None] * 3
    assert whitening.whiten_vectors(same.where("id = 9"), "id", "x").count() == 0


def _plain_negatives(rows, anchors):
    """All windows by full comparison; rows are (id, label, whole-numbered vector)."""
    out = set()
    for anchor, label, v in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), i, other) for i, other, w in rows)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            out |= {(anchor, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_hard_negatives_equal_full_comparison(spark, data_root, tables):
    path = os.path.join(data_root, tables)
    rows = []
    for r in spark.read.parquet(f"{path}/embeddings.parquet").collect():
        if r["label"] is not None and _usable(r["embedding"]):
            label = (r["label"] + 1) % 10 if r["vec_id"] % 7 == 0 else r["label"]
            rows.append((r["vec_id"], label, [math.floor(256 * c) for c in r["embedding"]]))
    want = _plain_negatives(rows, {i for i, _, _ in rows if i % 100 == 0})
    assert {tuple(r) for r in queries.hard_negative_rows(spark, path).collect()} == want


def test_hard_negatives_with_clusters_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SCORED_ROWS", 10)  # so that the search can stop early
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 3)
    rng = np.random.default_rng(3)
    centres = rng.integers(-200, 200, size=(12, 6))
    rows = [(i, int(rng.integers(0, 3)), (centres[i % 12] + rng.integers(-3, 4, size=6) * (i % 5 > 0)).tolist()) for i in range(400)]
    odd = [(900, None, [1] * 6), (901, 1, None), (902, 1, [1, 2]), (903, 1, [2**40] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<long>")
    got = hard_negatives.mine_hard_negatives(df, "vec_id % 40 = 0").collect()
    assert {tuple(r) for r in got} == _plain_negatives(rows, set(range(0, 400, 40)))
    assert hard_negatives.mine_hard_negatives(df.where("vec_id < 0"), "true").count() == 0


def test_token_ids_are_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    ids = TokenIds(read_ranks(TOKENIZER))
    rng = np.random.default_rng(5)
    # Made-up texts from characters where cuts are easily misplaced.
    characters = list(" \n\t\r'slt9a.é漢²½’…") + ["  ", "\n\n", " ", " ", "\x1c", "<|endoftext|>", " the", "'ll"]
    texts = ["", "one two", *("".join(rng.choice(characters, size=n)) for n in rng.integers(1, 15, size=3000))]
    for text in texts:
        assert np.frombuffer(ids.of_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_best_two_fit_swaps_the_shortest_piece_for_two():
    # Greedily 6 + 3 leaves a gap of 1; 2 + 2 in place of the 3 leaves none.
    assert sequence_packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10) == [(1, {6: 1, 2: 2}), (1, {3: 1})]
    # Equal fillings are planned once, however many sequences they make.
    assert sequence_packing.best_two_fit({6: 10**12, 4: 10**12}, 10) == [(10**12, {6: 1, 4: 1})]
    assert sequence_packing.best_two_fit({}, 10) == []


def _check_packing(docs, packed, room):
    """Every id of every document lies in one place of one sequence, in order, without gaps."""
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    pieces, sequences, tokens = defaultdict(list), defaultdict(list), 0
    for r in packed:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in docs:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        tokens += len(ids)
        first = (len(ids) - 1) % room + 1
        starts = [0, *range(first, len(ids), room)]
        want = [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
        assert sorted(pieces.pop(doc)) == want
    assert not pieces
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= room
    return len(sequences), -(-tokens // room)


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_token_sequences_hold_every_document(spark, data_root, tables):
    path = os.path.join(data_root, tables)
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    n, least = _check_packing(docs, queries.token_sequences(spark, path).collect(), 2048)
    assert n <= 1.01 * least + 1


def test_short_sequences_of_odd_texts(spark):
    texts = [None, "", "word " * 40, "one two three", "one two three", "x" * 5000, "漢字 " * 9]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, length int")
    packed = sequence_packing.pack_sequences(docs, TOKENIZER, sequence_tokens=16)
    rows = [r.asDict() | {"ids_crc32": zlib.crc32(r["ids"])} for r in packed.collect()]
    _check_packing(list(enumerate(texts)), rows, 16)
    assert sequence_packing.pack_sequences(docs.where("doc_id < 0"), TOKENIZER).count() == 0
