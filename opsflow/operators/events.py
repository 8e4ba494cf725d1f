"""Event relay: classify incoming envelopes, pull out their messages, stop loops, stamp the hop and
fan each message out to every configured target.

Envelopes are (seq, received_at, queue, message_id, body) where ``body`` is JSON text of one of many
shapes (topic, queue, storage notification, stream, build job, schedule, load balancer, instance,
API proxy, relay-to-relay). The body is parsed once into a VARIANT and every test and extraction reads
that binary value, so a row is parsed a single time however many rules look at it.

Targets come from the relay settings, a short fixed list; fan-out explodes that literal list on each
message row, so it needs neither a join nor a shuffle. Only storage notifications are joined to the
object listing, and only they are shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.columns import (
    epoch_seconds,
    evaluate_once,
    integer_or_null,
    json_quote,
    json_value,
    last_part,
    micros_text,
    url_decode_or_raw,
    variant_text,
)
from opsflow.functions.key_filter import keep_possible_matches
from opsflow.session import materialize

# Setting prefixes of the delivery targets and the kind each stands for.
DELIVERY_TARGETS = {
    "SQS_URL": "queue",
    "SNS_ARN": "topic",
    "LAMBDA_NAME": "function",
    "HTTP_URL": "http",
    "BUILD_PROJECT": "build",
}
# Setting prefixes of the relay's own stores and counters.
STORE_TARGETS = {
    "DDB_TABLE": "table",
    "DDB_COUNTER_TABLE": "counter",
    "S3_BUCKET": "bucket",
    "EFS_PATH": "filesystem",
    "RDS_TABLE": "sql",
    "PARAM_COUNTER": "parameter",
}
ALL_TARGETS = {**DELIVERY_TARGETS, **STORE_TARGETS}

MESSAGE_LOG_TTL_SECONDS = 24 * 3600


def _keys(c: Column) -> Column:
    return F.map_keys(c)


def _has(keys: Column, name: str) -> Column:
    return F.coalesce(F.array_contains(keys, name), F.lit(False))



def with_variant(envelopes: DataFrame) -> DataFrame:
    """Envelopes with their body parsed into a VARIANT ``_v``, once per row."""
    return evaluate_once(envelopes, _v=json_value("body"))


def classify_column(v: Column, body: Column) -> Column:
    """Source kind of a parsed envelope; the first matching rule wins. Key tests are on presence."""
    top = F.try_variant_get(v, "$", "map<string,variant>")
    records = F.try_variant_get(v, "$.Records", "array<variant>")
    has_record = F.coalesce(F.size(records) > 0, F.lit(False))
    rkeys = _keys(F.try_variant_get(v, "$.Records[0]", "map<string,variant>"))
    tkeys = _keys(top)
    rc_keys = _keys(F.try_variant_get(v, "$.requestContext", "map<string,variant>"))
    return (
        F.when(top.isNull(), F.lit("invalid"))
        .when(has_record & _has(rkeys, "Sns"), F.lit("sns"))
        .when(has_record & (F.try_variant_get(v, "$.Records[0].eventSource", "string") == "aws:sqs"), F.lit("sqs"))
        .when(has_record & _has(rkeys, "s3"), F.lit("s3"))
        .when(has_record & _has(rkeys, "kinesis"), F.lit("kinesis"))
        .when(has_record, F.lit("api"))
        .when(_has(tkeys, "CodePipeline.job"), F.lit("codepipeline"))
        .when(F.try_variant_get(v, "$.source", "string") == "aws.events", F.lit("events"))
        .when(_has(rc_keys, "elb"), F.lit("elb"))
        .when(_has(tkeys, "requestContext"), F.lit("api"))
        .when(body.contains("AWS:EC2"), F.lit("ec2"))
        .when(F.try_variant_get(v, "$.source", "string") == "aws:lambda", F.lit("lambda"))
        .otherwise(F.lit("api"))
    )


def event_classify(envelopes: DataFrame) -> DataFrame:
    """(seq, kind) for every envelope; a body that is not a JSON object is 'invalid'."""
    e = with_variant(envelopes)
    return e.select("seq", classify_column(F.col("_v"), F.col("body")).alias("kind"))


def classified(envelopes: DataFrame) -> DataFrame:
    """Envelopes with their parsed body and kind, for the later relay steps."""
    e = with_variant(envelopes)
    return evaluate_once(e, kind=classify_column(F.col("_v"), F.col("body")))


def storage_key(v: Column) -> tuple[Column, Column]:
    """(bucket, decoded key) of a storage notification's first record."""
    bucket = F.try_variant_get(v, "$.Records[0].s3.bucket.name", "string")
    key = url_decode_or_raw(F.try_variant_get(v, "$.Records[0].s3.object.key", "string"))
    return bucket, key


def dedupe_objects(objects: DataFrame) -> DataFrame:
    """Copies of one (bucket, key) in a listing count once."""
    return objects.dropDuplicates(["bucket", "key"])


def attach_objects(envelopes_classified: DataFrame, objects: DataFrame) -> DataFrame:
    """Storage notifications joined to the stored objects they name (left join on bucket and key).

    Returns seq, received_at, bucket, key, status, size, message. The key ends in '.txt'
    (case-sensitive) to be read: status text (valid UTF-8), bad_text, missing, or not_text.
    """
    bucket, key = storage_key(F.col("_v"))
    s3 = materialize(
        evaluate_once(envelopes_classified.where(F.col("kind") == "s3"), bucket=bucket, key=key).select("seq", "received_at", "bucket", "key")
    )
    is_txt = F.coalesce(F.col("key").endswith(".txt"), F.lit(False))
    # Only bodies that a notification may name are moved.
    named = keep_possible_matches(objects.where(F.col("key").endswith(".txt")).select("bucket", "key", "body"), s3.where(is_txt), ["bucket", "key"])
    objs = dedupe_objects(named).select(
        "bucket",
        "key",
        F.lit(True).alias("_found"),
        F.octet_length("body").cast("long").alias("_bytes"),
        F.col("body").cast("string").alias("_text"),
    )
    joined = s3.join(objs, ["bucket", "key"], "left")
    valid = F.coalesce(F.is_valid_utf8(F.col("_text")), F.lit(False))
    status = (
        F.when(~is_txt, F.lit("not_text"))
        .when(F.col("_found").isNull(), F.lit("missing"))
        .when(valid, F.lit("text"))
        .otherwise(F.lit("bad_text"))
    )
    message = F.when(~is_txt, F.concat(F.lit("File "), F.col("key"), F.lit(" is not .txt"))).when(
        F.col("_found").isNotNull() & valid, F.col("_text")
    )
    size = F.when(is_txt, F.col("_bytes"))
    return evaluate_once(joined, status=status, size=size, message=message).select(
        "seq", "received_at", "bucket", "key", "status", "size", "message"
    )


def event_attach_object(envelopes_classified: DataFrame, objects: DataFrame) -> DataFrame:
    """(seq, bucket, key, status, size, message) for every storage notification."""
    return attach_objects(envelopes_classified, objects).drop("received_at")


def proxy_body(v: Column) -> Column:
    """The request body of an API proxy event, parsed: a text body is parsed as JSON (null when it
    is not JSON), any other body is taken as it is."""
    body_v = F.try_variant_get(v, "$.body", "variant")
    body_is_text = F.schema_of_variant(body_v) == "STRING"
    return F.when(body_is_text, json_value(F.try_variant_get(v, "$.body", "string"))).otherwise(body_v)


def _api_message(v: Column, parsed: Column, api_mode: str) -> Column:
    """Message of an API request. Proxy mode reads the request body (``parsed`` is its
    :func:`proxy_body`); other modes the event itself."""
    if api_mode.upper() != "PROXY":
        return F.coalesce(variant_text(v, "$.message"), F.to_json(v))
    body_v = F.try_variant_get(v, "$.body", "variant")
    body_s = F.try_variant_get(v, "$.body", "string")
    parsed_obj = F.try_variant_get(parsed, "$", "map<string,variant>")
    has_msg = _has(_keys(parsed_obj), "message")
    return (
        F.when(body_v.isNull() | F.is_variant_null(body_v), F.lit("{}"))
        .when(parsed.isNull(), F.concat(F.lit("Error parsing Proxy Body: "), body_s))
        .when(parsed_obj.isNotNull() & has_msg, variant_text(parsed, "$.message"))
        .when(parsed_obj.isNotNull(), F.to_json(parsed))
        .otherwise(variant_text(parsed, "$"))
    )


def event_extract(envelopes_classified: DataFrame, objects: DataFrame, api_mode: str = "PROXY") -> DataFrame:
    """(seq, kind, source, message, received_at) of every envelope that is valid JSON.

    Storage notifications take their message from the stored object (see :func:`attach_objects`);
    only they go through the join, the other kinds are a projection of the parsed body.
    """
    v = F.col("_v")
    kind = F.col("kind")
    resource = F.try_variant_get(v, "$.resources[0]", "string")
    source = (
        F.when(kind == "sns", F.concat(F.lit("aws:sns:"), last_part(F.try_variant_get(v, "$.Records[0].Sns.TopicArn", "string"), ":")))
        .when(kind == "sqs", F.lit("aws:sqs"))
        .when(kind == "kinesis", F.lit("aws:kinesis"))
        .when(kind == "codepipeline", F.lit("aws:codepipeline"))
        .when(kind == "events", F.lit("aws.events"))
        .when(kind == "elb", F.lit("aws:elb"))
        .when(kind == "ec2", F.lit("AWS:EC2"))
        .when(kind == "lambda", F.lit("aws:lambda"))
        .otherwise(F.lit("API"))
    )
    message = (
        F.when(kind == "sns", variant_text(v, "$.Records[0].Sns.Message"))
        .when(kind == "sqs", variant_text(v, "$.Records[0].body"))
        .when(kind == "kinesis", F.lit(""))
        .when(kind == "codepipeline", F.concat(F.lit("Job ID: "), F.coalesce(variant_text(v, '$["CodePipeline.job"].id'), F.lit(""))))
        .when(kind == "events", F.concat(F.lit("Event from "), F.coalesce(last_part(resource, "/"), F.lit(""))))
        .when(kind == "elb", F.lit("HTTP request from ALB"))
        .when(kind == "ec2", F.coalesce(variant_text(v, "$.message"), F.lit("No message")))
        .when(kind == "lambda", variant_text(v, "$.message"))
        .otherwise(_api_message(v, F.col("_body"), api_mode))
    )
    rest = envelopes_classified.where(~kind.isin("invalid", "s3"))
    is_proxy_api = (kind == "api") & F.lit(api_mode.upper() == "PROXY")
    rest = evaluate_once(rest, _body=F.when(is_proxy_api, proxy_body(v)))
    others = evaluate_once(rest, source=source, message=message).select(
        "seq", "kind", "source", "message", "received_at"
    )
    s3 = attach_objects(envelopes_classified, objects).select(
        "seq",
        F.lit("s3").alias("kind"),
        F.concat(F.lit("aws:s3"), F.coalesce(F.col("bucket"), F.lit(""))).alias("source"),
        "message",
        "received_at",
    )
    return others.unionByName(s3)


def event_loop_guard(messages: DataFrame, node: str) -> DataFrame:
    """Drop messages that already name this node (case-sensitive substring); null messages stay."""
    if not node:
        raise ValueError("the relay node name must not be empty")
    return messages.where(F.col("message").isNull() | ~F.col("message").contains(node))


def hop_time(received_at: Column | str = "received_at") -> Column:
    return micros_text(received_at)


# A hop as ``event_stamp`` writes it: kind, node, source and time.
HOP = r"(?s)([^:]+): ([^:]+?)\. Source: (.*?)\. Date/Time: (.*?)\. <- "


def event_stamp(messages: DataFrame, node_kind: str, node: str) -> DataFrame:
    """Prepend ``<kind>: <node>. Source: <source>. Date/Time: <ts>. <- `` to each message."""
    stamped = F.concat(
        F.lit(f"{node_kind}: {node}. Source: "),
        F.coalesce(F.col("source"), F.lit("")),
        F.lit(". Date/Time: "),
        hop_time(),
        F.lit(". <- "),
        F.coalesce(F.col("message"), F.lit("")),
    )
    return messages.withColumn("stamped", stamped)


def event_fan_out(stamped: DataFrame, targets: list[tuple[str, str]]) -> DataFrame:
    """One delivery row per stamped message and configured target.

    ``targets`` are the (target_kind, target) pairs of the relay settings, a short fixed list; each
    message row is expanded in place by exploding that literal list, with no join and no shuffle.
    """
    if not targets:
        return stamped.select("*", F.lit(None).cast("string").alias("target_kind"), F.lit(None).cast("string").alias("target")).limit(0)
    lit = F.array(*[F.struct(F.lit(k).alias("target_kind"), F.lit(t).alias("target")) for k, t in targets])
    return stamped.select("*", F.inline(lit))


def outbox_payload(kind: Column, message: Column, source: Column) -> Column:
    """The payload each delivery kind expects."""
    return (
        F.when(kind == "queue", message)
        .when(kind == "topic", F.to_json(F.struct(json_quote(message).alias("default"))))
        .when(kind == "function", F.to_json(F.struct(message.alias("message"), source.alias("source"))))
        .when(kind == "http", json_quote(message))
        .when(kind == "build", F.to_json(F.struct(message.alias("EVENT"))))
    )


def event_outbox(deliveries: DataFrame) -> DataFrame:
    """Encoded payloads for the queue, topic, function, http and build deliveries."""
    kinds = list(DELIVERY_TARGETS.values())
    d = deliveries.where(F.col("target_kind").isin(kinds))
    return d.select(
        "seq",
        "target_kind",
        "target",
        outbox_payload(F.col("target_kind"), F.col("stamped"), F.col("source")).alias("payload"),
    )


def event_archive(deliveries: DataFrame, node: str) -> DataFrame:
    """One stored text object per stamped message and archive kind.

    Bucket targets keep ``<node>/<node>:<ts>.txt``; file-system targets ``<node>:<ts>.txt``. Two
    messages with the same time share a key; the higher seq is what stays.
    """
    d = deliveries.where(F.col("target_kind").isin("bucket", "filesystem"))
    name = F.concat(F.lit(f"{node}:"), hop_time(), F.lit(".txt"))
    key = F.when(F.col("target_kind") == "bucket", F.concat(F.lit(f"{node}/"), name)).otherwise(name)
    rows = d.select("target_kind", key.alias("archive_key"), "seq", F.col("stamped").alias("body"), "received_at")
    return rows.groupBy("target_kind", "archive_key").agg(
        F.max("seq").alias("seq"),
        F.max_by("body", "seq").alias("body"),
        F.max_by("received_at", "seq").alias("received_at"),
    )


def event_ttl_log(stamped: DataFrame, node: str, as_of_epoch: int | None = None, ttl_seconds: int = MESSAGE_LOG_TTL_SECONDS) -> DataFrame:
    """Expiring message log: id ``<node>:<ts>``, an equal id overwrites (highest seq stays);
    entries already expired at ``as_of_epoch`` are hidden."""
    rows = stamped.select(
        F.concat(F.lit(f"{node}:"), hop_time()).alias("id"),
        "seq",
        F.col("stamped").alias("message"),
        (epoch_seconds("received_at") + F.lit(ttl_seconds)).alias("expires_at"),
    )
    latest = rows.groupBy("id").agg(
        F.max("seq").alias("seq"), F.max_by("message", "seq").alias("message"), F.max_by("expires_at", "seq").alias("expires_at")
    )
    if as_of_epoch is not None:
        latest = latest.where(F.col("expires_at") > F.lit(as_of_epoch))
    return latest


def event_counter(deliveries: DataFrame, counter_targets: list[str]) -> DataFrame:
    """Messages delivered to each counter table target, from an initial 0 (every target listed)."""
    counts = deliveries.where(F.col("target_kind") == "counter").groupBy("target").agg(F.count("*").alias("n"))
    spark = deliveries.sparkSession
    targets = spark.createDataFrame([(t,) for t in counter_targets], "target string")
    return targets.join(counts, "target", "left").select(
        "target", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("count")
    )


def counted_up(value: Column, n: Column) -> Column:
    """A counter stored as text after ``n`` increments: an integer goes up by ``n``, anything else is set to 0 by the first one."""
    v = integer_or_null(value)
    return F.when(n == 0, value).when(v.isNotNull(), (v + n).cast("string")).otherwise((n - 1).cast("string"))


def event_param_counter(stamped: DataFrame, names: list[str], stored: dict[str, str]) -> DataFrame:
    """Counter parameters stored as text, after one increment per stamped message.

    An integer v (sign, digits, white space around) becomes v + n; anything else, a missing name
    included, is reset to 0 by the first message, giving n - 1. With no messages the value stays.
    Each message adds one to every counter, as a partial aggregate per name.
    """
    spark = stamped.sparkSession
    if not names:
        return spark.createDataFrame([], "name string, value string")
    counts = stamped.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("name")).groupBy("name").count()
    start = spark.createDataFrame([(n, stored.get(n)) for n in dict.fromkeys(names)], "name string, value string")
    joined = start.join(counts, "name", "left")
    return joined.select("name", counted_up(F.col("value"), F.coalesce(F.col("count"), F.lit(0))).alias("value"))


def redelivered(envelopes: DataFrame) -> DataFrame:
    """Envelopes whose message_id an envelope with a lower seq already had: (seq, message_id, first_seq)."""
    first = envelopes.groupBy("message_id").agg(F.min("seq").alias("first_seq"), F.max("seq").alias("_last"))
    repeated = first.where("_last > first_seq").drop("_last")
    return envelopes.select("seq", "message_id").join(repeated, "message_id").where("seq > first_seq").select(
        "seq", "message_id", "first_seq"
    )


def relay_hop_trace(stamped: DataFrame) -> DataFrame:
    """The hops at the start of each stamped text, newest first, each beginning where the one before ended.

    The first text that is not a hop ends the reading, so hops quoted within a message don't count.
    """
    hops = F.regexp_extract_all("stamped", F.lit(r"\G" + HOP), F.lit(0))
    part = lambda i: F.regexp_extract("_hop", "^" + HOP, i)
    return stamped.select("seq", F.posexplode(hops).alias("_i", "_hop")).select(
        "seq",
        (F.col("_i") + 1).alias("hop"),
        part(1).alias("kind"),
        part(2).alias("node"),
        part(3).alias("source"),
        part(4).alias("hop_time"),
    )
