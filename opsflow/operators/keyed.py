"""Keyed tables: a key-value API log replayed as tables.

Requests are (seq, received_at, http_method, body, query_params) in log order. POST and PUT store
``value:METHOD`` under a key, GET reads the value current at that point in the log, PATCH updates
named attributes of an item. Methods are compared exactly, so ``get`` is an unknown method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.asof import last_before, seq_bucket
from opsflow.functions.columns import json_value, evaluate_once, variant_text

WRITE_METHODS = ("POST", "PUT")


def parsed_requests(requests: DataFrame) -> DataFrame:
    """Requests with the write key and data, the read key, and the status each request gets without
    looking at the table (GET hits are decided by :func:`kv_lookup`). Each body is parsed once."""
    requests = evaluate_once(requests, _v=json_value("body"))
    v = F.col("_v")
    value = F.try_variant_get(v, "$.Value", "array<variant>")
    pair = F.coalesce(F.size(value) == 2, F.lit(False))
    key = F.when(pair, variant_text(v, "$.Value[0]"))
    data = F.when(pair, F.concat(variant_text(v, "$.Value[1]"), F.lit(":"), F.col("http_method")))
    method = F.col("http_method")
    is_write = method.isin(*WRITE_METHODS)
    stored = is_write & pair & key.isNotNull() & (key != "") & data.isNotNull()
    write_status = F.when(pair & key.isNotNull(), F.lit(200)).otherwise(F.lit(400))

    params = F.col("query_params")
    id_param = F.filter(params, lambda p: p["name"] == "ID")
    has_params = F.coalesce(F.size(params) > 0, F.lit(False))
    has_id = F.coalesce(F.size(id_param) > 0, F.lit(False))
    read_key = F.when(has_params & has_id, id_param[0]["value"])
    read_status = F.when(~has_params | ~has_id, F.lit(400))

    status = F.when(is_write, write_status).when(method == "GET", read_status).otherwise(F.lit(400)).cast("int")
    return evaluate_once(
        requests,
        write_key=F.when(stored, key),
        write_data=F.when(stored, data),
        read_key=F.when(method == "GET", read_key),
        status=status,
    ).select("seq", "received_at", "http_method", "write_key", "write_data", "read_key", "status")


def kv_upsert(requests: DataFrame) -> DataFrame:
    """The table after every stored write: the highest-seq write of each key wins."""
    w = parsed_requests(requests).where(F.col("write_key").isNotNull())
    return w.groupBy(F.col("write_key").alias("id")).agg(F.max_by("write_data", "seq").alias("data"))


def kv_lookup(requests: DataFrame, app: str = "", stage: str = "", version: str = "") -> DataFrame:
    """Every GET answered with the value current just before it: 400 without an ID parameter,
    404 for a key with no earlier stored write, else 200 and the data (with the app suffix when an
    app name is set)."""
    p = parsed_requests(requests)
    events = p.where(F.col("write_key").isNotNull() | (F.col("http_method") == "GET")).select(
        "seq",
        F.coalesce("write_key", "read_key").alias("_key"),
        "write_data",
        "http_method",
        "status",
    )
    answered = last_before(events, ["_key"], ["seq"], "write_data", "_current", seq_bucket("seq"))
    gets = answered.where(F.col("http_method") == "GET")
    suffix = f", from App Name:{app} Stage:{stage} Version:{version}" if app else ""
    status = F.when(F.col("status") == 400, F.lit(400)).when(F.col("_current").isNull(), F.lit(404)).otherwise(F.lit(200))
    data = F.when(status == 200, F.concat(F.col("_current"), F.lit(suffix)))
    return gets.select("seq", status.cast("int").alias("status"), data.alias("data"))


def kv_api_job(requests: DataFrame, app: str = "", stage: str = "", version: str = "") -> DataFrame:
    """Every request answered: (seq, status, data). Stored writes carry their data, GET hits the
    value current at that point, everything else a null data."""
    p = parsed_requests(requests)
    others = p.where(F.col("http_method") != "GET").select("seq", "status", F.col("write_data").alias("data"))
    return others.unionByName(kv_lookup(requests, app, stage, version))


def kv_patch(requests: DataFrame) -> DataFrame:
    """Items after every PATCH: each named attribute keeps its latest non-null value."""
    v = F.col("_v")
    id_v = F.try_variant_get(v, "$.ID", "variant")
    is_text_id = F.schema_of_variant(id_v) == "STRING"
    item_id = F.when(is_text_id, F.try_variant_get(v, "$.ID", "string"))
    patch_rows = evaluate_once(requests.where(F.col("http_method") == "PATCH"), _v=json_value("body"))
    patches = evaluate_once(
        patch_rows,
        id=item_id,
        ip=variant_text(v, "$.IP"),
        ping_status=variant_text(v, "$.PingStatus"),
    ).where(F.col("id").isNotNull() & (F.col("id") != ""))

    def latest(c: str) -> Column:
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)

    return patches.groupBy("id").agg(latest("ip"), latest("ping_status"))


def kv_scan(items: DataFrame, required: str, columns: list[str]) -> DataFrame:
    """Items that have ``required`` set, projected to ``columns``."""
    return items.where(F.col(required).isNotNull()).select(*columns)
