"""Ordered lookups across buckets, and text operators against plain Python."""

import base64

import regex
from pyspark.sql import functions as F

from opsflow.functions.asof import last_before, running_total, seq_bucket
from opsflow.operators import text as H
from opsflow.plans import inventory as P


def test_last_before_carries_values_across_buckets(spark):
    rows = [("k", s, (f"v{s}" if s % 4 == 0 else None)) for s in range(1, 30)] + [("j", 5, "x"), ("j", 6, None)]
    df = spark.createDataFrame(rows, "key string, seq long, value string")
    got = {(r.key, r.seq): r.prev for r in last_before(df, ["key"], ["seq"], "value", "prev", seq_bucket("seq", 3)).collect()}
    for (k, s), prev in got.items():
        earlier = [r for r in rows if r[0] == k and r[1] < s and r[2] is not None]
        assert prev == (max(earlier, key=lambda r: r[1])[2] if earlier else None)
    totals = {r.seq: r.total for r in running_total(df.where("key = 'k'").withColumn("one", F.lit(1)), ["key"], ["seq"], "one", "total", seq_bucket("seq", 4)).collect()}
    assert totals == {s: s for s in range(1, 30)}


def test_last_before_starts_from_given_values(spark):
    df = spark.createDataFrame([("k", 1, None), ("k", 4, "v4"), ("k", 9, None), ("j", 5, None), (None, 6, None)], "key string, seq long, value string")
    start = spark.createDataFrame([("k", "k0"), ("i", "i0"), (None, "n0")], "key string, value string")
    found = last_before(df, ["key"], ["seq"], "value", "prev", seq_bucket("seq", 3), start=start)
    assert {r.seq: r.prev for r in found.collect()} == {1: "k0", 4: "k0", 9: "v4", 5: None, 6: None}


def test_a_second_lookup_over_the_same_buckets_finds_its_rows_in_place(spark):
    df = spark.createDataFrame([("k", s, f"v{s}") for s in range(9)], "key string, seq long, value string").withColumn("part", seq_bucket("seq", 3))

    def twice(bucket):
        once = last_before(df, ["key"], ["seq"], "value", "before", bucket)
        return last_before(once, ["key"], ["seq"], "before", "two_before", bucket)

    shuffles = lambda rows: rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    named, computed = twice("part"), twice(seq_bucket("seq", 3))
    assert shuffles(named) < shuffles(computed)
    assert sorted(r.two_before or "" for r in named.collect()) == sorted(r.two_before or "" for r in computed.collect())


def test_uppercase_counts_match_the_unicode_property(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/stored_objects.parquet").where("bucket = 'ops-inbox'").dropDuplicates(["bucket", "key"]).collect()
    exp = {}
    for r in rows:
        try:
            text = bytes(r.body).decode("utf-8")
        except UnicodeDecodeError:
            continue
        exp[r.key] = len(regex.findall(r"\p{Uppercase}", text))
    got = {r.key: r.uppercase_count for r in P.text_uppercase_count(spark, sf01).collect()}
    assert got == exp


def test_marked_blocks_are_removed(spark):
    scripts = {
        "a": "#!/bin/bash\n# BEGIN-LAB\nsecret\n# END-LAB\nkeep\n# BEGIN-LAB\nmore\n# END-LAB\n  \n",
        "b": "start\n# BEGIN-LAB\nunclosed\n",
        "c": "x # BEGIN-LAB y\n# END-LAB\nz",
    }
    rows = [(k, '{"LaunchTemplateName": "%s", "UserData": "%s"}' % (k, base64.b64encode(v.encode()).decode())) for k, v in scripts.items()]
    rows.append(("bad", '{"LaunchTemplateName": "bad", "UserData": "@@not-base64@@"}'))
    df = spark.createDataFrame(rows, "resource_id string, item string").withColumn("_v", F.try_parse_json("item"))
    got = {r.name: r.text for r in H.text_strip_blocks(df).collect()}
    assert got == {"a": "#!/bin/bash\nkeep", "b": "start\n# BEGIN-LAB\nunclosed", "c": "x # BEGIN-LAB y\n# END-LAB\nz", "bad": None}


def test_artifact_upper_uses_full_case_mapping(spark):
    from opsflow.operators import events as E

    # Made-up build job and artifact for the test.
    env = spark.createDataFrame(
        [(1, '{"CodePipeline.job": {"id": "j", "data": {"inputArtifacts": [{"location": {"s3Location": {"bucketName": "in", "objectKey": "a.txt"}}}], "outputArtifacts": [{"location": {"s3Location": {"bucketName": "out", "objectKey": "b.txt"}}}]}}}')],
        "seq long, body string",
    )
    objs = spark.createDataFrame([("in", "a.txt", bytearray("straße".encode()))], "bucket string, key string, body binary")
    jobs = E.classified(env.withColumn("received_at", F.current_timestamp()))
    got = [tuple(r) for r in H.text_artifact_upper(jobs, objs).collect()]
    assert got == [(1, "out", "b.txt", "STRASSE")]
