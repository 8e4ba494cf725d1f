"""Named billing queries over an exported tables folder.

Each function takes (spark, tables_dir) and returns a DataFrame; ``cur_lines`` holds one row per CSV
line of each cost-and-usage report file, ``envelopes`` the relay's incoming events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.operators import cost as C
from opsflow.plans.cost_ledger import DEFAULT_TAG_KEY, read_ledger, run_ledger_job, run_report_intake
from opsflow.plans.redelivery import run_redelivery
from opsflow.session import materialize, scratch_path
from opsflow.sources.billing_files import scan_report_files
from opsflow.sources.tables import read_table

# Job parameters: the ledger is retained for 30 days before 2026-05-01.
AS_OF = dt.date(2026, 5, 1)
DAYS = 30
# The retention example prunes from an earlier day.
RETAIN_AS_OF = dt.date(2026, 4, 20)
# The upsert example splits the history: files delivered before this day form the old ledger.
UPSERT_SPLIT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cur_lines")


def cost_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_arrivals(read_table(spark, tables_dir, "envelopes"))


def cost_report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_report_date(_lines(spark, tables_dir))


def cost_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_clean(_lines(spark, tables_dir))


def cost_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_currency(_lines(spark, tables_dir))


def cost_by_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_by_usage(_lines(spark, tables_dir)).drop("delivered_at")


def cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_rollup(_lines(spark, tables_dir))


def cost_scan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_scan_rejects(_lines(spark, tables_dir))


def unpruned_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file applied in delivery order to an empty ledger, nothing pruned."""
    return C.ledger_from_updates(C.ledger_updates(_lines(spark, tables_dir)))


def retained_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger the billing job keeps: all files, retained for ``DAYS`` before ``AS_OF``."""
    return C.ledger_retain(unpruned_ledger(spark, tables_dir), AS_OF, DAYS).select(*C.LEDGER_COLUMNS)


def ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    updates = C.ledger_updates(_lines(spark, tables_dir))
    split = F.lit(UPSERT_SPLIT)
    old = C.ledger_from_updates(updates.where(F.col("delivered_at") < split))
    new = updates.where(F.col("delivered_at") >= split)
    return C.ledger_upsert(old, new).select(*C.LEDGER_COLUMNS)


def ledger_retain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.ledger_retain(unpruned_ledger(spark, tables_dir), RETAIN_AS_OF, DAYS).select(*C.LEDGER_COLUMNS)


def ledger_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_summary(_lines(spark, tables_dir), unpruned_ledger(spark, tables_dir))


def _run_summary(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    return C.ledger_run_summary(C.file_catalog(lines), C.cost_currency(lines), ledger, AS_OF, DAYS)


def ledger_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One document per tag, written with the metadata block beside them and read back."""
    out = scratch_path(spark, "ledger-export")
    ledger = materialize(unpruned_ledger(spark, tables_dir))
    C.ledger_metadata(_run_summary(_lines(spark, tables_dir), ledger), DEFAULT_TAG_KEY, DAYS).write.json(f"{out}/metadata")
    C.ledger_export(C.ledger_retain(ledger, AS_OF, DAYS)).write.parquet(f"{out}/documents")
    return spark.read.parquet(f"{out}/documents")


def ledger_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.ledger_import(C.ledger_export(retained_ledger(spark, tables_dir)))


def cost_tag_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_tag_daily_totals(retained_ledger(spark, tables_dir))


def cost_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole billing job into a fresh ledger folder and return the committed ledger."""
    state_dir = scratch_path(spark, "cost-ledger")
    run_ledger_job(spark, _lines(spark, tables_dir), state_dir, AS_OF, DAYS)
    return read_ledger(spark, state_dir)


def cost_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of all raw report files by header name, without the files that can't be read whole."""
    lines = scan_report_files(read_table(spark, tables_dir, "report_files")).where("problem is null")
    return lines.select("object_key", "line_no", "tag_name", "product_code", "usage_type", "unblended_cost", "currency_code", "pricing_currency")


def cost_currency_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_currency_conflicts(_lines(spark, tables_dir))


def cost_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_restatements(_lines(spark, tables_dir))


def cost_tag_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.cost_tag_variants(retained_ledger(spark, tables_dir))


def report_intake_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all raw report files into a fresh ledger folder and return what became of each file."""
    return run_report_intake(spark, read_table(spark, tables_dir, "report_files"), scratch_path(spark, "report-intake"), AS_OF, DAYS)


def report_redelivery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take all raw report files into a fresh folder, later deliveries of a report replacing its earlier costs tag by tag."""
    return run_redelivery(spark, read_table(spark, tables_dir, "report_files"), scratch_path(spark, "report-redelivery"))
