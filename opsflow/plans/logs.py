"""Named log and load-test queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opsflow.operators import logs as L
from opsflow.session import scratch_path
from opsflow.sources.tables import read_table

# The harvest collects these groups' errors with a traceback since the start of April.
HARVEST_GROUPS = ("/svc/checkout-api", "/fn/orbit")
HARVEST_SINCE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
HARVEST_TERMS = ("ERROR", "Traceback")


def log_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    since_ms = int(HARVEST_SINCE.timestamp() * 1000)
    return L.log_harvest(read_table(spark, tables_dir, "log_events"), HARVEST_GROUPS, since_ms, HARVEST_TERMS)


def log_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.log_error_counts(read_table(spark, tables_dir, "log_events"))


def loadtest_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loadtest_summaries(read_table(spark, tables_dir, "run_log_lines"))


def loadtest_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loadtest_latest(read_table(spark, tables_dir, "run_log_lines"))


def loadtest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loadtest_report(read_table(spark, tables_dir, "test_samples"))


def loadtest_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loadtest_percentiles(read_table(spark, tables_dir, "test_samples"))


def loadtest_error_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loadtest_error_codes(read_table(spark, tables_dir, "test_samples"))


def loadtest_apdex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.loadtest_apdex(read_table(spark, tables_dir, "test_samples"))


def log_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.log_exceptions(read_table(spark, tables_dir, "log_events"))


def write_dashboard(samples: DataFrame, out_dir: str) -> dict[str, str]:
    """Write every table of the load-test dashboard under ``out_dir``; returns their paths."""
    tables = {
        "timeline": L.loadtest_timeline(samples),
        "statistics": L.loadtest_report(samples),
        "percentiles": L.loadtest_percentiles(samples),
        "scores": L.loadtest_apdex(samples),
        "errors": L.loadtest_error_codes(samples),
    }
    for name, table in tables.items():
        table.write.parquet(f"{out_dir}/{name}")
    return {name: f"{out_dir}/{name}" for name in tables}


def loadtest_dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole dashboard into a fresh folder and return its time line."""
    samples = read_table(spark, tables_dir, "test_samples")
    return spark.read.parquet(write_dashboard(samples, scratch_path(spark, "loadtest-dashboard"))["timeline"])
