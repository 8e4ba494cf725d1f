"""Archive, expiring log and counters on a few hand-made messages."""

import datetime as dt

from opsflow.operators import events as E
from opsflow.plans import relay

AT = dt.datetime(2026, 3, 1, 12, 0, 0, 5)


def test_the_later_message_of_one_moment_stays_in_the_archive(spark):
    rows = [(1, "bucket", "b", "old", AT), (2, "bucket", "b", "new", AT), (2, "filesystem", "f", "new", AT), (3, "queue", "q", "x", AT)]
    df = spark.createDataFrame(rows, "seq long, target_kind string, target string, stamped string, received_at timestamp")
    got = {r["target_kind"]: r for r in E.event_archive(df, "hub").collect()}
    assert set(got) == {"bucket", "filesystem"}
    assert got["bucket"]["seq"] == 2 and got["bucket"]["body"] == "new"
    assert got["bucket"]["archive_key"] == "hub/" + got["filesystem"]["archive_key"]
    assert got["filesystem"]["archive_key"].startswith("hub:2026-03-01") and got["filesystem"]["archive_key"].endswith(".txt")


def test_log_entries_expire_after_their_time(spark):
    rows = [(1, "first", AT), (2, "second", AT), (3, "later", AT + dt.timedelta(hours=1))]
    df = spark.createDataFrame(rows, "seq long, stamped string, received_at timestamp")
    expiry = int(AT.replace(tzinfo=dt.timezone.utc).timestamp()) + 60
    messages = lambda as_of: sorted(r["message"] for r in E.event_ttl_log(df, "hub", as_of, ttl_seconds=60).collect())
    assert messages(None) == messages(expiry - 1) == ["later", "second"]
    assert messages(expiry) == ["later"]


def test_counters_start_at_zero(spark):
    df = spark.createDataFrame([("counter", "a"), ("counter", "a"), ("queue", "b")], "target_kind string, target string")
    assert {r["target"]: r["count"] for r in E.event_counter(df, ["a", "b"]).collect()} == {"a": 2, "b": 0}


def test_only_hops_at_the_start_of_a_text_are_traced(spark):
    hop = "Lambda: {}. Source: {}. Date/Time: {}. <- "
    texts = {
        1: hop.format("hub-eu", "aws:sqs", "now") + "Hello",
        2: hop.format("hub-eu", "", "") + hop.format("edge", "a. Source: b\nc", "today: noon") + "See: " + hop.format("quoted", "s", "t"),
        3: hop.format("hub-eu", "s", "t") + "Lambda: a:b. Source: s. Date/Time: t. <- ",
        4: hop.format("hub-eu", "s", "t") + "é" * 100_000,
    }
    df = spark.createDataFrame(list(texts.items()), "seq long, stamped string")
    assert sorted(map(tuple, E.relay_hop_trace(df).collect())) == [
        (1, 1, "Lambda", "hub-eu", "aws:sqs", "now"),
        (2, 1, "Lambda", "hub-eu", "", ""),
        (2, 2, "Lambda", "edge", "a. Source: b\nc", "today: noon"),
        (3, 1, "Lambda", "hub-eu", "s", "t"),
        (4, 1, "Lambda", "hub-eu", "s", "t"),
    ]


def test_each_repeat_of_a_message_points_to_its_first_delivery(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (5, "a"), (6, "A")], "seq long, message_id string")
    assert sorted(map(tuple, E.redelivered(df).collect())) == [(3, "a", 1), (5, "a", 1)]


def test_redelivered_envelopes_account_for_their_deliveries(spark, sf01):
    repeats = relay.relay_redeliveries(spark, sf01).collect()
    frames = relay.relay_frames(spark, sf01)
    sent = {r["seq"]: r["count"] for r in relay.deliveries(frames, E.DELIVERY_TARGETS).groupBy("seq").count().collect()}
    assert repeats and {r["seq"]: r["extra_deliveries"] for r in repeats} == {r["seq"]: sent.get(r["seq"], 0) for r in repeats}
