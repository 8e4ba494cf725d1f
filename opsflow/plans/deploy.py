"""Named deployment-report queries and the post-deploy report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.operators import inventory as G
from opsflow.operators import pipelines as P
from opsflow.session import scratch_path
from opsflow.sources.tables import read_table


def _states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deploy_states")


def deploy_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.deploy_actions(_states(spark, tables_dir))


def deploy_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.deploy_status(_states(spark, tables_dir))


def deploy_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.pipeline_domain(read_table(spark, tables_dir, "inventory"))


def page_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.page_check(read_table(spark, tables_dir, "fetched_pages"))


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _states(spark, tables_dir),
        G.pipeline_domain(read_table(spark, tables_dir, "inventory")),
        read_table(spark, tables_dir, "fetched_pages"),
    )


def deploy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.deploy_report(*_inputs(spark, tables_dir))


SUMMARY_COLUMNS = ["pipeline_name", "status", "minutes", "seconds", "domain", "page_ok", "action_count"]


def run_deploy_report_job(states: DataFrame, domains: DataFrame, pages: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the per-pipeline summary (``summary``), one notification row (subject, body) per
    pipeline (``notifications``) and one text report file per pipeline (``reports/pipeline=<name>/``).

    Each step reads the table the previous one wrote, so the inputs are scanned and joined once."""
    spark = states.sparkSession
    paths = {k: f"{out_dir}/{k}" for k in ("summary", "notifications", "reports")}
    P.deploy_summary(states, domains, pages).write.mode("overwrite").parquet(paths["summary"])
    summary = spark.read.parquet(paths["summary"])
    report = P.deploy_report(states, domains, pages, summary)
    report.select("pipeline_name", "file_name", "subject", "body").write.mode("overwrite").parquet(paths["notifications"])
    notes = spark.read.parquet(paths["notifications"])
    notes.select(F.col("pipeline_name").alias("pipeline"), "body").repartition("pipeline").write.mode(
        "overwrite"
    ).partitionBy("pipeline").text(paths["reports"])
    return paths


def deploy_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    states, domains, pages = _inputs(spark, tables_dir)
    paths = run_deploy_report_job(states, domains, pages, scratch_path(spark, "deploy-report"))
    return spark.read.parquet(paths["summary"]).select(*SUMMARY_COLUMNS)
