"""Filtering by the hashes of wanted keys."""

from opsflow.functions import key_filter


def test_no_match_is_lost_and_few_others_stay(spark, monkeypatch):
    rows = spark.range(200_000).selectExpr("concat('b', id % 3) bucket", "concat('k', id) key", "id")
    wanted = rows.where("id % 50 = 0").select("bucket", "key")
    kept = key_filter.keep_possible_matches(rows, wanted, ["bucket", "key"])
    assert kept.columns == rows.columns
    assert kept.join(wanted, ["bucket", "key"], "left_semi").count() == wanted.count() == 4000
    assert kept.count() < 4000 + 200_000 // 14
    nulls = spark.createDataFrame([(None, "k0"), ("b0", "k0")], "bucket string, key string")
    assert key_filter.keep_possible_matches(nulls, nulls, ["bucket", "key"]).collect() == nulls.where("bucket = 'b0'").collect()
    assert key_filter.keep_possible_matches(rows, wanted.limit(0), ["bucket", "key"]).count() == 0
    monkeypatch.setattr(key_filter, "MAX_BITMAP_BYTES", 100)
    assert key_filter.keep_possible_matches(rows, wanted, ["bucket", "key"]).count() == 200_000
