"""Near duplicates, vectors, components and repeated passages against brute force on small made-up rows."""

import hashlib
import random
from collections import Counter

import numpy as np

from opsflow.llm import links, near_duplicates, repeated_text, vectors
from opsflow.llm.components import components


def _groups(ids, linked):
    """Links and least reachable id of each id."""
    around = {i: {j for j in ids if j != i and linked(i, j)} for i in ids}
    least = {}
    for i in sorted(ids):
        stack = [i]
        while stack:
            j = stack.pop()
            if j not in least:
                least[j] = i
                stack += around[j]
    return {i: (len(around[i]), least[i]) for i in ids}


def _documents():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "  \n", "one two", "one two", "one  two", "three"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(40, 120))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return dict(enumerate(texts))


def _shingles(text):
    w = (text or "").split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 3)  # so that groups are cut into blocks
    docs = _documents()
    sets = {i: _shingles(t) for i, t in docs.items()}
    want = _groups(docs, lambda i, j: bool(sets[i]) and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in docs.items()], "doc_id long, text string, node string, hash int")
    got = {r["id"]: (r["n_links"], r["group_id"]) for r in near_duplicates.near_duplicates(df).collect()}
    assert got == want
    kept = near_duplicates.drop_near_duplicates(df.union(df.where("doc_id = 7")))
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, (_, least) in want.items() if i == least)


def test_more_hashes_give_longer_bands():
    bands, rows = near_duplicates.choose_bands()
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= near_duplicates.MAX_HASHES


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 32))
    near = np.concatenate([base, base[:10] + 0.05 * rng.normal(size=(10, 32)), 3 * base[:5]])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(near)]
    rows += [(100, None), (101, [0.0] * 32), (102, [float("nan")] * 32), (103, [None] * 32), (104, []), (105, [1.0, 0.0]), (106, [2.0, 0.0])]
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    cosine = unit @ unit.T
    want = _groups(range(len(near)), lambda i, j: cosine[i, j] >= 0.95)
    want |= {i: (0, i) for i in range(100, 105)} | {105: (1, 105), 106: (1, 105)}
    got = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r["id"]: (r["n_links"], r["group_id"]) for r in got.collect()} == want


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 8)) * 2
    best, _ = vectors.nearest_lattice_points(x)
    shifts = [np.array(s) for s in ((1, 1, 0, 0, 0, 0, 0, 0), (1, 0, 0, -1, 0, 0, 0, 0), (0.5,) * 8, (-0.5,) * 8)]
    for point, row in zip(best / 2, x, strict=True):
        assert point.sum() % 2 == 0
        assert all(((row - point) ** 2).sum() <= ((row - point - s) ** 2).sum() + 1e-9 for s in shifts)


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2)]
    random.Random(1).shuffle(path)
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_nodes_that_only_look_into_a_bucket_do_not_meet(spark):
    rows = [(1, 5, False), (1, 6, False), (2, 7, True), (2, 8, False), (3, 9, True)]
    got = links.candidate_groups(spark.createDataFrame(rows, "bucket long, node long, is_home boolean")).collect()
    assert {(r["node"], r["component"]) for r in got} == {(7, 7), (8, 7)}


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passage = noise(400)
    texts = [None, "", noise(50), passage, noise(300) + passage[50:300] + noise(90), passage[:199], noise(80) + passage[100:350], "ab" * 300, noise(900)]
    texts += [texts[4], noise(70) + texts[8][300:460] + noise(70)]
    data = [(t or "").encode() for t in texts]
    uses = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    want = {}
    for k, b in enumerate(data):
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if uses[b[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(x for x, g in zip(b, gone, strict=True) if not g)
        want[k] = (len(b), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), kept, hashlib.sha256(kept).hexdigest())
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = repeated_text.remove_repeated(df).collect()
    assert {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"]), r["kept_sha256"]) for r in got} == want


def test_every_difference_lies_in_the_cover():
    for order in (3, 5, 11):
        size = order * order + order + 1
        cover = repeated_text.difference_cover(order)
        assert {(a - b) % size for a in cover for b in cover} == set(range(size))
