"""The redelivery job: a billing report that is delivered again replaces its earlier costs, tag by tag.

All files whose keys agree up to the time of day in their date segment are deliveries of one report. Layout of the job's folder
(all Parquet, partitioned by ``batch``, the run number, and ``attempt``, a fresh id per try):

* ``scan/``       - the lines of the files a run took in, or the problem of a file that can't be read whole.
* ``deliveries/`` - the files themselves, so that no run takes one in again.
* ``rejects/``    - one row for each of them that can't be used, with the reason.
* ``costs/``      - all current costs of every report the run changed, so nothing of a longer older delivery is left.
* ``runs/``       - written last; without its row, the other folders of a run are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.columns import MONEY
from opsflow.operators import cost as C
from opsflow.plans.cost_ledger import read_if_there
from opsflow.sources.billing_files import scan_report_files

_RUN = "batch int, attempt string"
_DELIVERY = "object_key string, delivered_at timestamp, report string, usable boolean"
_COSTS = "report string, tag string, product string, usage_type string, delivered_key string, delivered_at timestamp, cost decimal(38,18)"


def _committed(spark: SparkSession, state_dir: str, kind: str, schema: str) -> DataFrame:
    runs = read_if_there(spark, f"{state_dir}/runs", f"files long, {_RUN}").select("batch", "attempt")
    return read_if_there(spark, f"{state_dir}/{kind}", f"{schema}, {_RUN}").join(runs, ["batch", "attempt"], "left_semi")


def _current_costs(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each report's costs as of the last run that changed it."""
    costs = _committed(spark, state_dir, "costs", _COSTS)
    newest = costs.groupBy("report").agg(F.max("batch").alias("batch"))
    return costs.join(newest, ["report", "batch"], "left_semi").drop("batch", "attempt")


def report_costs(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current costs by report, tag, product and usage type, with the file that supplied them. ``stale`` marks costs that the
    report's newest readable delivery no longer has."""
    usable = _committed(spark, state_dir, "deliveries", _DELIVERY).where("usable")
    newest = usable.groupBy("report").agg(F.max_by("object_key", F.struct("delivered_at", "object_key")).alias("newest_key"))
    return _current_costs(spark, state_dir).join(newest, "report").select(
        "report", "tag", "product", "usage_type", "delivered_key", "cost", (F.col("delivered_key") != F.col("newest_key")).alias("stale")
    )


def run_redelivery(spark: SparkSession, files: DataFrame, state_dir: str) -> DataFrame:
    """Take the files (object_key, delivered_at, body) not yet taken in into the costs at ``state_dir`` and return :func:`report_costs`.
    A key may come once in ``files``; delivered again later, it is a new delivery.

    For each tag that a delivery has costs for, they replace all earlier costs of that tag in its report; other tags keep theirs.
    Deliveries count in order of their time, then of their key, whatever order they are taken in. Files without a
    valid date in their key and files that can't be read whole change nothing.
    """
    last = read_if_there(spark, f"{state_dir}/runs", f"files long, {_RUN}").agg(F.max("batch")).first()[0]
    batch, attempt = (last or 0) + 1, uuid.uuid4().hex

    def store(kind: str, rows: DataFrame) -> DataFrame:
        tagged = rows.withColumn("batch", F.lit(batch)).withColumn("attempt", F.lit(attempt))
        tagged.write.mode("append").partitionBy("batch", "attempt").parquet(f"{state_dir}/{kind}")
        own = spark.read.schema(tagged.schema).parquet(f"{state_dir}/{kind}").where((F.col("batch") == batch) & (F.col("attempt") == attempt))
        return own.drop("batch", "attempt")

    known = _committed(spark, state_dir, "deliveries", _DELIVERY).select("object_key", "delivered_at")
    _, undated = C.report_date_of("object_key")
    report = F.regexp_extract("object_key", rf"(?s)^(.*?[0-9]{{8}})T[0-9]{{6}}Z", 1)
    new = files.join(known, ["object_key", "delivered_at"], "left_anti").withColumn("undated", undated)
    scan = store("scan", scan_report_files(new.where("undated is null")))
    damaged = scan.where("problem is not null").select("object_key", "problem")
    catalog = new.select("object_key", "delivered_at", "undated", report.alias("report")).join(damaged, "object_key", "left")
    catalog = catalog.withColumn("reason", F.coalesce("undated", F.when(F.col("problem").isNotNull(), F.lit("unreadable"))))
    deliveries = store("deliveries", catalog.select("object_key", "delivered_at", "report", F.col("reason").isNull().alias("usable")))
    store("rejects", catalog.where("reason is not null").select("object_key", "delivered_at", "reason", "problem"))

    costs = C.cost_clean(scan.where("problem is null")).groupBy("object_key", "tag", "product", "usage_type").agg(F.sum("cost").cast(MONEY).alias("cost"))
    arrived = costs.join(deliveries.where("usable"), "object_key").withColumnRenamed("object_key", "delivered_key")
    before = _current_costs(spark, state_dir).join(arrived.select("report").distinct(), "report", "left_semi")
    both = before.unionByName(arrived.select(*before.columns))
    order = F.struct("delivered_at", "delivered_key")
    latest = both.groupBy("report", "tag").agg(F.max(order).alias("latest"))
    store("costs", both.join(latest, ["report", "tag"]).where(order == F.col("latest")).drop("latest"))
    store("runs", deliveries.agg(F.count("*").alias("files")))
    return report_costs(spark, state_dir)
