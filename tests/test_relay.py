"""Relay: each envelope shape, stamping, payloads, targets and counters."""

import datetime as dt
import json
from opsflow.operators import events as E
from opsflow.plans import relay as R
from opsflow.streaming import relay as stream
from opsflow.streaming.relay import delivered, start_relay_stream

T = dt.datetime(2026, 3, 1, 10, 0, 0, 1)

# Made-up envelopes for the test, one per shape.
BODIES = {
    1: ('{"Records":[{"Sns":{"TopicArn":"arn:aws:sns:r:0:alerts","Message":"hi sns"}}]}', "sns", "aws:sns:alerts", "hi sns"),
    2: ('{"Records":[{"eventSource":"aws:sqs","body":"hi sqs"}]}', "sqs", "aws:sqs", "hi sqs"),
    3: ('{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"my+file.png"}}}]}', "s3", "aws:s3b", "File my file.png is not .txt"),
    4: ('{"Records":[{"kinesis":{}}]}', "kinesis", "aws:kinesis", ""),
    5: ('{"Records":[{"dynamodb":{}}]}', "api", "API", "{}"),
    6: ('{"CodePipeline.job":{"id":"j1"}}', "codepipeline", "aws:codepipeline", "Job ID: j1"),
    7: ('{"source":"aws.events","resources":["arn:x:rule/nightly"]}', "events", "aws.events", "Event from nightly"),
    8: ('{"requestContext":{"elb":{}}}', "elb", "aws:elb", "HTTP request from ALB"),
    9: ('{"source":"AWS:EC2","message":"hi ec2"}', "ec2", "AWS:EC2", "hi ec2"),
    10: ('{"source":"AWS:EC2"}', "ec2", "AWS:EC2", "No message"),
    11: ('{"source":"aws:lambda","message":"hop"}', "lambda", "aws:lambda", "hop"),
    12: ('{"requestContext":{"apiId":"a"},"body":"{\\"message\\":\\"hi api\\"}"}', "api", "API", "hi api"),
    13: ('{"requestContext":{"apiId":"a"},"body":null}', "api", "API", "{}"),
    14: ('{"requestContext":{"apiId":"a"},"body":"plain text"}', "api", "API", "Error parsing Proxy Body: plain text"),
    15: ('{"requestContext":{"apiId":"a"},"body":"{\\"a\\":1}"}', "api", "API", '{"a":1}'),
    16: ('{"Sns": 1, "x": "AWS:EC2"}', "ec2", "AWS:EC2", "No message"),
    17: ('{"broken": ', "invalid", None, None),
    18: ('[1, 2]', "invalid", None, None),
    19: ('{"requestContext":null,"source":"aws:lambda"}', "api", "API", "{}"),
}


def envelopes(spark):
    rows = [(seq, T, "q", f"m{seq}", body) for seq, (body, *_rest) in BODIES.items()]
    return spark.createDataFrame(rows, "seq long, received_at timestamp, queue string, message_id string, body string")


def objects(spark):
    return spark.createDataFrame([], "bucket string, key string, size long, body binary")


def test_every_shape_is_classified_and_extracted(spark):
    env = envelopes(spark)
    kinds = {r.seq: r.kind for r in E.event_classify(env).collect()}
    assert kinds == {s: v[1] for s, v in BODIES.items()}
    got = {r.seq: (r.source, r.message) for r in E.event_extract(E.classified(env), objects(spark)).collect()}
    exp = {s: (v[2], v[3]) for s, v in BODIES.items() if v[1] != "invalid"}
    assert got == exp


def test_loop_guard_stamp_and_payloads(spark):
    rows = [(1, "API", "hello", T), (2, "API", "hub-eu: relay. <- x", T), (3, "aws:kinesis", None, T)]
    msgs = spark.createDataFrame(rows, "seq long, source string, message string, received_at timestamp")
    stamped = E.event_stamp(E.event_loop_guard(msgs, "hub-eu"), "Lambda", "hub-eu")
    got = {r.seq: r.stamped for r in stamped.collect()}
    assert got == {
        1: "Lambda: hub-eu. Source: API. Date/Time: 2026-03-01 10:00:00.000001. <- hello",
        3: "Lambda: hub-eu. Source: aws:kinesis. Date/Time: 2026-03-01 10:00:00.000001. <- ",
    }
    fan = E.event_fan_out(stamped.where("seq = 1"), [("queue", "q1"), ("topic", "t1"), ("function", "f1"), ("http", "h1"), ("build", "b1")])
    pay = {r.target_kind: r.payload for r in E.event_outbox(fan).collect()}
    m = got[1]
    assert pay["queue"] == m
    assert json.loads(json.loads(pay["topic"])["default"]) == m
    assert json.loads(pay["function"]) == {"message": m, "source": "API"}
    assert json.loads(pay["http"]) == m
    assert json.loads(pay["build"]) == {"EVENT": m}


def test_parameter_counters_add_or_reset(spark):
    stamped = spark.createDataFrame([(i,) for i in range(5)], "seq long")
    names = ["a", "b", "neg", "space", "missing"]
    stored = {"a": "7", "b": "abc", "neg": "-3", "space": " 12"}
    got = {r.name: r.value for r in E.event_param_counter(stamped, names, stored).collect()}
    assert got == {"a": "12", "b": "4", "neg": "2", "space": "17", "missing": "4"}
    none = {r.name: r.value for r in E.event_param_counter(stamped.limit(0), names, stored).collect()}
    assert none == {"a": "7", "b": "abc", "neg": "-3", "space": " 12", "missing": None}


def test_relay_job_delivers_every_guarded_message_to_every_target(spark, sf01):
    frames = R.relay_frames(spark, sf01)
    n_msgs = frames.stamped.count()
    n_targets = len([t for t in frames.config.targets if t[0] in E.DELIVERY_TARGETS.values()])
    out = R.event_relay_job(spark, sf01)
    assert out.count() == n_msgs * n_targets
    assert out.where(out.payload.contains("Date/Time")).count() == out.count()
    assert frames.stamped.where(frames.stamped.message.contains(frames.config.node)).count() == 0


def test_the_stream_finds_objects_stored_after_its_start(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    settings = spark.createDataFrame([("NODE_NAME", "hub"), ("SQS_URL_1", "q"), *((f"OTHER_{i}", "x") for i in range(20))], "name string, value string")
    schema = "seq long, received_at timestamp, queue string, message_id string, body string"
    at = dt.datetime(2026, 3, 1)

    def store_object(key, text):
        rows = [("b", key, len(text), at, "e", None, text.encode())]
        spark.createDataFrame(rows, "bucket string, key string, size long, last_modified timestamp, etag string, content_type string, body binary").write.mode("append").parquet(store)

    for seq in (1, 2):
        store_object(f"{seq}.txt", f"text {seq}")
        body = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"%d.txt"}}}]}' % seq
        spark.createDataFrame([(seq, at, "q", str(seq), body)], schema).write.mode("append").parquet(landing)
        if seq == 1:
            read = lambda: spark.read.parquet(store)
            query = start_relay_stream(spark, landing, spark.read.parquet(landing).schema, read, settings, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=False)
        query.processAllAvailable()
    query.stop()
    sent = {r["seq"]: r["payload"] for r in delivered(spark, str(tmp_path / "out")).collect()}
    assert set(sent) == {1, 2} and all(f"text {seq}" in payload for seq, payload in sent.items())


def test_a_single_file_is_relayed_by_many_tasks(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    settings = spark.createDataFrame([("NODE_NAME", "hub"), ("SQS_URL_1", "q")], "name string, value string")
    # Made-up messages for the test.
    rows = spark.range(500).selectExpr("id AS seq", "timestamp'2026-03-01' AS received_at", "'q' AS queue", "string(id) AS message_id", """'{"source":"AWS:EC2","message":"hi"}' AS body""")
    rows.coalesce(1).write.parquet(landing)
    start_relay_stream(spark, landing, rows.schema, lambda: objects(spark), settings, out, str(tmp_path / "ckpt")).awaitTermination()
    assert delivered(spark, out).count() == 500
    assert len(spark.read.parquet(f"{out}/outbox").inputFiles()) == spark.sparkContext.defaultParallelism > 1


DELIVERY = "seq long, target_kind string, target string, payload string"


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_only_repeated_deliveries_are_sorted(spark, tmp_path, monkeypatch):
    out, sent = str(tmp_path), [(1, "queue", "a", "x"), (1, "queue", "b", "x"), (2, "queue", "a", "y"), (None, "queue", "a", "z"), (1, "http", None, "x")]
    R.write_outbox(spark.createDataFrame(sent, DELIVERY), f"{out}/outbox")
    once = delivered(spark, out)
    assert "Aggregate" not in _final_plan(once)
    assert {tuple(r) for r in once.collect()} == set(sent) and once.count() == len(sent)

    again = [(1, "queue", "b", "x"), (None, "queue", "a", "z"), (3, "queue", "a", "w")]
    R.write_outbox(spark.createDataFrame(again, DELIVERY), f"{out}/outbox", "queue")
    for most in (stream.MAX_REPEATED, 0):
        monkeypatch.setattr(stream, "MAX_REPEATED", most)
        rows = [tuple(r) for r in delivered(spark, out).collect()]
        assert len(rows) == len(sent) + 1 and set(rows) == {*sent, *again}


def test_a_relay_without_targets_has_no_deliveries(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    row = (0, dt.datetime(2026, 3, 1), "q", "m", json.dumps({"source": "aws:lambda", "message": "hello"}))
    env = spark.createDataFrame([row], "seq long, received_at timestamp, queue string, message_id string, body string")
    env.write.parquet(landing)
    objects = spark.createDataFrame([], "bucket string, key string, body binary")
    settings = spark.createDataFrame([("NODE_NAME", "hub"), ("NODE_KIND", "Lambda")], "name string, value string")
    start_relay_stream(spark, landing, env.schema, lambda: objects, settings, out, str(tmp_path / "ckpt")).awaitTermination()
    assert delivered(spark, out).count() == 0
