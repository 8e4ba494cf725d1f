"""The pipeline's stages on odd rows, one after the other. All texts, names and secrets are made up for these tests."""

import corpus_pipeline

# Besides the documents' own columns, some that bear names the operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, hash string, node string, doc string, size string, position string, `order` string, host string"


def words(start, n):
    return " ".join(f"word{start}x{i}" for i in range(n))


def row(doc_id, text, source="a.example"):
    return (doc_id, text, None, source, None, 7, "hash", "node", "doc", "size", None, "order", "host")


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def texts(df):
    return sorted((r["doc_id"], r["text"]) for r in df.collect())


def test_stages_keep_clean_documents_and_their_columns(spark):
    secret = "AKIA" + "Q7" * 10
    first, near = words(1, 200), words(1, 199) + " changed"
    docs = [
        row(1, first), row(2, near), row(3, first), row(4, words(4, 80), None), row(4, words(4, 80), None),
        row(5, f"{words(5, 60)} {secret} end"), row(6, words(6, 60_000)), row(7, None), row(8, ""), row(9, "too short"),
        row(10, "again and again " * 50), row(11, words(11, 60), "b.example"),
    ]
    df = spark.createDataFrame(docs, SCHEMA)

    good = stage("quality rules")(spark, df, "")
    assert [i for i, _ in texts(good)] == [1, 2, 3, 4, 4, 5, 6, 11]
    single = stage("n-gram join")(spark, good, "")
    assert [i for i, _ in texts(single)] == [1, 4, 5, 6, 11]
    masked = stage("secret scan")(spark, single, "")
    assert [i for i, _ in texts(masked)] == [1, 4, 5, 6, 11]
    changed = dict(texts(masked))
    assert secret not in changed[5] and changed[5].startswith(words(5, 60)) and changed[5].endswith(" end")
    assert {i: t for i, t in changed.items() if i != 5} == {i: t for i, t in texts(single) if i != 5}
    mixed = stage("source mix")(spark, masked, "")
    assert set(texts(mixed)) <= set(texts(masked))
    assert good.columns == single.columns == masked.columns == mixed.columns == df.columns

    pieces = {}
    for r in stage("packing")(spark, masked, "").collect():
        pieces.setdefault(r["doc_id"], {})[r["piece_no"]] = r["text"]
    assert {i: "".join(p[k] for k in sorted(p)) for i, p in pieces.items()} == changed


def test_every_stage_takes_any_rows_at_all(spark):
    odd = spark.createDataFrame([row(None, None, None), row(1, ""), row(1, ""), row(2, " \n\t"), row(3, "é"), row(3, "other")], SCHEMA)
    for name, run in corpus_pipeline.STAGES:
        for df in (odd, odd.limit(0)):
            rows = run(spark, df, "").count()
            assert rows == {"quality rules": 0, "source mix": rows}.get(name, df.count())
