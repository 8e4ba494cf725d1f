"""Numbered rows in keyed state, and the relay's stores that last across micro-batches."""

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from opsflow.operators import events as E
from opsflow.operators import logs as L
from opsflow.streaming import loadtest, numbered, relay

UTC = dt.timezone.utc
SUMMARY = "2026-04-02 02:23:18,000 INFO o.a.j.r.Summariser: summary = {} in 00:12:30 = 57.3/s Avg: 879 Min: 2 Max: 8820 Err: 875 (2.03%)"
LINES = "run_id string, line_no long, line string"


def test_intervals_hold_the_same_numbers_as_a_set():
    rng = random.Random(1)
    for _ in range(200):
        begins, ends, seen = np.array([], np.int64), np.array([], np.int64), set()
        for _ in range(5):
            numbers = rng.choices(range(-5, 30), k=rng.randint(0, 8))
            begins, ends = numbered.add_numbers(begins, ends, np.array(numbers, np.int64))
            seen |= set(numbers)
        assert [x for a, b in zip(begins, ends, strict=True) for x in range(a, b)] == sorted(seen)
        assert all(begins[1:] > ends[:-1])


def test_latest_summaries_of_repeated_and_late_lines_across_restarts(spark, tmp_path):
    """The log lines are made up. One run has a line number in a far block, one has no summary, one has no name."""
    far = 3 * numbered.BLOCK
    parts = [
        [("a", 5, SUMMARY.format(5)), ("a", 2, "x"), ("w", 1, "x"), ("w", 2, "x"), (None, 1, "x"), ("n", None, SUMMARY.format(1))],
        [("a", 3, SUMMARY.format(3)), ("a", 2, "x"), ("w", 2, "x"), ("w", far, "x"), ("b", 1, SUMMARY.format(1))],
        [("b", far, SUMMARY.format(9)), ("b", 7, SUMMARY.format(7)), ("w", 1, "x"), ("m", 1, "INFO o.a.j.r.Summariser: summary = broken")],
    ]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for part in parts:
        rows = spark.createDataFrame(part, LINES)
        rows.coalesce(1).write.mode("append").parquet(landing)
        loadtest.start_latest_stream(spark, landing, rows.schema, out, checkpoint).awaitTermination()
    want = L.loadtest_latest(spark.createDataFrame([r for part in parts for r in part], LINES))
    got = loadtest.latest_table(spark, out)
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_archive_log_and_counters_keep_one_message_per_key_across_batches(spark, tmp_path):
    """Made-up messages: the second and third share their time, and the third file repeats an envelope."""
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    first, second = dt.datetime(2026, 3, 1, 23, 0), dt.datetime(2026, 3, 2, 12, 0)
    rows = [[(1, first, "one")], [(2, second, "two")], [(3, second, "three"), (1, first, "one")]]
    values = {"NODE_NAME": "hub", "S3_BUCKET_1": "b", "SQS_URL_1": "q", "DDB_COUNTER_TABLE_1": "t", "PARAM_COUNTER_1": "hits", "hits": "7"}
    settings = spark.createDataFrame(list(values.items()), "name string, value string")
    objects = spark.createDataFrame([], "bucket string, key string, size long, last_modified timestamp, etag string, content_type string, body binary")
    schema = "seq long, received_at timestamp, queue string, message_id string, body string"
    counts = []
    for part in rows:
        envelopes = [(seq, at, "q", str(seq), '{"source":"AWS:EC2","message":"%s"}' % text) for seq, at, text in part]
        df = spark.createDataFrame(envelopes, schema)
        df.coalesce(1).write.mode("append").parquet(landing)
        relay.start_relay_stream(spark, landing, df.schema, lambda: objects, settings, out, checkpoint).awaitTermination()
        tables, parameters = relay.counters(spark, out, settings)
        counts.append((tables.first()["count"], parameters.first()["value"]))
    assert counts == [(1, "8"), (2, "9"), (3, "10")]

    stored = relay.archived(spark, out).where(F.col("target_kind") == "bucket").collect()
    assert sorted((r["seq"], r["body"].rsplit(" ", 1)[1]) for r in stored) == [(1, "one"), (3, "three")]

    live = lambda *at: sorted(r["seq"] for r in relay.live_log(spark, out, dt.datetime(*at, tzinfo=UTC)).collect())
    assert live(2026, 3, 2) == [1, 3] and live(2026, 3, 2, 23) == [3] and live(2026, 3, 3, 12) == []
    gone = [r["folder"] for r in relay.expired_log_folders(spark, out, dt.datetime(2026, 3, 3, tzinfo=UTC)).collect()]
    assert gone == [f"{out}/message_log/expires_on=2026-03-02"]
    assert E.MESSAGE_LOG_TTL_SECONDS == 86_400
