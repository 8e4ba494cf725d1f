"""Named key-value queries and the key-value API job over the ``kv_requests`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opsflow.operators import keyed as K
from opsflow.session import scratch_path
from opsflow.sources.tables import read_table

# The API answers reads with this application's name, stage and version.
APP, STAGE, VERSION = "hub", "prod", "1"


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kv_requests")


def kv_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.kv_upsert(_requests(spark, tables_dir))


def kv_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.kv_lookup(_requests(spark, tables_dir), APP, STAGE, VERSION)


def kv_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.kv_patch(_requests(spark, tables_dir))


def kv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.kv_scan(K.kv_patch(_requests(spark, tables_dir)), "ping_status", ["id", "ping_status"])


def run_kv_api_job(requests: DataFrame, out_dir: str) -> dict[str, str]:
    """Answer the whole log and write the final table (``table``) and the answered log (``log``)."""
    paths = {"table": f"{out_dir}/table", "log": f"{out_dir}/log"}
    K.kv_upsert(requests).write.mode("overwrite").parquet(paths["table"])
    answers = K.kv_api_job(requests)
    requests.join(answers, "seq").write.mode("overwrite").parquet(paths["log"])
    return paths


def kv_api_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the API job into a fresh folder and return the answers read back from the request log."""
    out = scratch_path(spark, "kv-api")
    paths = run_kv_api_job(_requests(spark, tables_dir), out)
    return spark.read.parquet(paths["log"]).select("seq", "status", "data")
