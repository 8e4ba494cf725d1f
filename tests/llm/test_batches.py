"""Mixing, packing, sharding and url rules on small made-up rows, and every operator on an empty table."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsflow.llm import mixing, near_duplicates, packing, privacy, quality, queries, repeated_text, secrets, sharding, urls, vectors


def _targets(sizes, weights, passes):
    """Share out by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > passes * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: float(passes * sizes[s]) for s in full}
        left -= sum(passes * sizes[s] for s in full)
        free -= full
    return target


def test_the_mix_meets_its_targets(spark):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(0, 40)), s) for i, s in enumerate(rng.choice(["a", "b", "c", "d", "tiny"], p=[0.6, 0.2, 0.1, 0.09, 0.01], size=800).tolist())]
    rows += [(900, "x y", None), (901, None, "empty")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = df.select("doc_id", "source", F.size(F.filter(F.split(F.coalesce("text", F.lit("")), " "), lambda w: w != "")).cast("long").alias("size"), mixing.draw_order("doc_id", "text").alias("order"))
    got = mixing.plan_mix(sized).toPandas()
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in {r[2] for r in rows}}
    want = _targets(sizes, [5, 2, 1], 3)
    for source, part in got.groupby(got.source.fillna("-"), dropna=False):
        name = None if source == "-" else source
        assert part.target.iloc[0] == pytest.approx(want[name])
        assert abs(part.taken.sum() - want[name]) <= part["size"].max() / 2 + 1e-6
        assert (part.taken <= 3 * part["size"]).all()
    assert all(0 <= p <= 1 for ps in got.positions for p in ps)
    mixed = mixing.mix_documents(df)
    assert mixed.columns == df.columns
    assert mixed.count() == got.positions.map(len).sum()


def test_what_is_taken_comes_from_the_sorted_mix(spark, tmp_path):
    """Also for documents that are left out, empty or there twice."""
    rows = [(i % 290, "w " * (i % 290 % 7), "abc"[i % 290 % 3] if i % 290 % 40 else None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    sized = docs.select("doc_id", "source", F.lit(1).cast("long").alias("size"), mixing.draw_order("doc_id", "text").alias("order"))
    parts = mixing.sort_mix(mixing.plan_mix(sized)).select("position").rdd.glom().collect()
    positions = [r["position"] for part in parts for r in part]
    used = [p for p in positions if p is not None]
    assert used == sorted(used) and positions[len(positions) - len(used) :] == used and len(used) < len(positions)

    got = queries.source_mix(spark, str(tmp_path))
    assert "rangepartitioning(position" in got._jdf.queryExecution().executedPlan().toString()
    found = got.collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    assert all(r["taken"] == r["size"] * len(r["positions"]) for r in found)
    assert sum(len(r["positions"]) for r in found) == mixing.mix_documents(docs).count()


def test_heavy_sources_lead_early(spark):
    rows = [(i, s, 10, i * 2**54 - 2**62) for i in range(500) for s in ("a", "b", "c")]
    got = mixing.plan_mix(spark.createDataFrame(rows, "doc_id long, source string, size long, `order` long")).toPandas()
    half = got.explode("positions").dropna().groupby("source").positions.apply(lambda p: (p.astype(float) < 0.5).mean())
    assert half["a"] == pytest.approx(0.55, abs=0.01) and half["c"] == pytest.approx(0.375, abs=0.02)


def test_buckets_have_the_least_padding():
    histogram = {1: 5, 3: 2, 4: 9, 7: 1, 8: 4, 12: 3}
    padding = lambda bounds: sum(n * (min(b for b in bounds if b >= k) - k) for k, n in histogram.items())
    for buckets in range(1, 8):
        best = min(padding([*c, 12]) for k in range(min(buckets, 6)) for c in combinations([1, 3, 4, 7, 8], k))
        found = packing.best_buckets(histogram, buckets)
        assert len(found) <= buckets and padding(found) == best


def test_packed_pieces_give_the_texts_again(spark):
    rng = np.random.default_rng(3)
    texts = [None, "", " \n ", " lead", *(" \n".join("é" * int(rng.integers(1, 4)) for _ in range(int(rng.integers(1, 90)))) for _ in range(200))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.pack_documents(df, max_tokens=32, buckets=4, batch_tokens=100).toPandas()
    for i, part in got.sort_values("piece_no").groupby("doc_id"):
        if (texts[i] or "").strip():
            assert "".join(part.text) == texts[i]
            assert (part.n_tokens == part.text.map(lambda t: len(t.split()))).all()
    packed = got.dropna(subset="batch_no")
    assert len(got) - len(packed) == 3 and packed.bucket_tokens.nunique() <= 4 and (packed.padding >= 0).all()
    for (bucket, _), part in packed.groupby(["bucket_tokens", "batch_no"]):
        assert sorted(part.slot) == list(range(len(part))) and len(part) * bucket <= 100


def test_batches_follow_the_training_order(spark, tmp_path):
    """Repeats of a document that lie far apart in the mix don't meet in a batch."""
    rows = [(i % 500, f"word {i % 500} " * (i % 9 + 1)) for i in range(1000)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "at long, doc_id long, text string")
    frame.repartitionByRange(5, "at").sortWithinPartitions("at").drop("at").write.parquet(str(tmp_path / "mix"))
    docs = packing.stored_order(spark.read.parquet(str(tmp_path / "mix")), "place")
    assert [(r["doc_id"], r["text"]) for r in docs.orderBy("place").collect()] == rows
    packed = packing.pack_documents(docs, buckets=3, batch_tokens=2048, order_col="place").toPandas()
    assert len(packed) == 1000 and not packed.duplicated(["bucket_tokens", "batch_no", "doc_id"]).any()
    assert not packed.duplicated(["bucket_tokens", "batch_no", "slot"]).any()


def test_shards_are_equal_and_gapless(spark):
    df = spark.range(1003, numPartitions=7).withColumn("shard", F.lit("mine"))
    first, second = (sharding.shuffle_to_shards(df, 16).toPandas().sort_values("id").reset_index(drop=True) for _ in range(2))
    assert first.equals(second) and first.id.tolist() == list(range(1003))
    sizes = first.groupby("shard").size()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 1
    assert all(sorted(p.slot) == list(range(len(p))) for _, p in first.groupby("shard"))


def test_communication_matrix_adds_up_and_draws_fairly():
    sizes = [10, 0, 995, 0, 0, 3 * 10**10]
    matrix = [sharding.communication_row(np.cumsum([0, *sizes]), part, 16, seed=1) for part in range(6)]
    assert [sum(row) for row in matrix] == sizes
    columns = [sum(c) for c in zip(*matrix, strict=True)]
    assert max(columns) - min(columns) <= 1
    rng = np.random.default_rng(0)
    draws = [sharding.draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert np.mean(draws) == pytest.approx(6, abs=0.1) and np.var(draws) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, abs=0.3)


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
URLS = {
    "http://Example.COM/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
    "x://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://b.net/es/x://c.com/": ("b.net", "/es/x://c.com/", "net/es/", "block"),
    "http://b.net?/es/": ("b.net", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_the_longest_rule_wins_in_the_index_and_in_the_join(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate([*URLS, *URLS])], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for limit in (urls.MAX_INDEX_BYTES, 0):
        rows = urls.judge_urls(pages, rules, max_index_bytes=limit).select("doc.url", "host", "path", "rule", "verdict").collect()
        assert len(rows) == 2 * len(URLS) and {r[0]: tuple(r[1:]) for r in rows} == URLS
    assert {r["verdict"] for r in urls.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}


def test_equal_digests_are_told_apart_by_their_strings():
    bounds, strings = np.array([[0, 1, 0], [1, 2, 1]]), np.frombuffer(b"ab", np.uint8)
    digests = np.array([urls.xxhash.xxh64_intdigest(b"b")] * 2, np.uint64)
    assert urls._probe([b"b", b"c"], digests, bounds, strings).tolist() == [1, -1]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    steps = [quality.keep_good_documents, near_duplicates.drop_near_duplicates, secrets.mask_secrets, mixing.mix_documents, privacy.sanitise]
    for step in steps:
        out = step(docs)
        assert out.columns == docs.columns and out.count() == 0
    for step in (packing.pack_documents, repeated_text.remove_repeated, lambda d: sharding.shuffle_to_shards(d, 4)):
        assert step(docs).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
