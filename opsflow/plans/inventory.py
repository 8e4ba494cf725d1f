"""Named inventory, object and text queries over ``inventory``, ``stored_objects`` and ``envelopes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.operators import events as E
from opsflow.operators import inventory as G
from opsflow.operators import objects as O
from opsflow.operators import text as H
from opsflow.session import scratch_path
from opsflow.sources.tables import read_table

# The listing query looks at the static assets of every bucket.
LIST_PREFIX, LIST_SUFFIX = "static/", ""
# Captured versions are promoted into the buckets a manifest lists for this state.
PROMOTE_STATE = "prod"


def _inv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "inventory")


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_objects")


def snapshot_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.snapshot_latest(_inv(spark, tables_dir))


def snapshot_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.snapshot_orphans(_inv(spark, tables_dir))


def image_retirement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.image_retirement(_inv(spark, tables_dir))


def group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.group_members(_inv(spark, tables_dir))


def instance_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.instance_by_tag(_inv(spark, tables_dir))


def instance_relay_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.instance_relay_targets(_inv(spark, tables_dir))


def service_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.service_endpoints(_inv(spark, tables_dir))


def object_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.object_list(_objects(spark, tables_dir), LIST_PREFIX, LIST_SUFFIX)


def object_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.object_metadata(_objects(spark, tables_dir)).select("bucket", "key", "content_type", "metadata")


def write_snapshot(snapshot: DataFrame, path: str) -> None:
    snapshot.write.mode("overwrite").partitionBy("app", "version").parquet(path)


def object_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture every manifest's dev buckets, written partitioned by app and version, and read back."""
    out = scratch_path(spark, "object-snapshot")
    snapshot = O.object_snapshot(_objects(spark, tables_dir))
    write_snapshot(snapshot, out)
    # With its schema, a version such as 1.10 stays text.
    return spark.read.schema(snapshot.schema).parquet(out).select("app", "version", "base_bucket", "key", "body", "content_type")


def object_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each manifest's captured version restored into its production buckets."""
    objects = _objects(spark, tables_dir)
    out = scratch_path(spark, "object-snapshot")
    captured = O.object_snapshot(objects)
    write_snapshot(captured, out)
    snapshot = spark.read.schema(captured.schema).parquet(out)
    return O.object_promote(snapshot, O.manifests(objects), PROMOTE_STATE, objects).select(
        "app", "version", "bucket", "key", "content_type", "origin", F.octet_length("body").cast("long").alias("size")
    )


def text_uppercase_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.text_uppercase_count(_objects(spark, tables_dir))


def text_artifact_upper(spark: SparkSession, tables_dir: str) -> DataFrame:
    jobs = E.classified(read_table(spark, tables_dir, "envelopes")).where(F.col("kind") == "codepipeline")
    return H.text_artifact_upper(jobs, _objects(spark, tables_dir))


def text_strip_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    templates = G.latest(_inv(spark, tables_dir), "launch_template").withColumnRenamed("v", "_v")
    return H.text_strip_blocks(templates)


def fleet_shutdown_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.fleet_shutdown(_inv(spark, tables_dir))


def release_rollout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll every app's newest release out to its later stages, into a fresh folder, and return what each bucket holds."""
    return run_release_rollout(_objects(spark, tables_dir), scratch_path(spark, "release-rollout"))


def run_release_rollout(objects: DataFrame, out_dir: str) -> DataFrame:
    """Write the newest releases to ``out_dir``/captured and what they put into later stages' buckets to ``out_dir``/restored.

    Returns one row per object of a target bucket afterwards: new, overwritten or kept. Nothing is deleted.
    """
    spark = objects.sparkSession
    manifest = O.manifests(O.newest_manifests(objects))
    captured = O.object_snapshot(objects, manifest=manifest)
    write_snapshot(captured, f"{out_dir}/captured")
    captured = spark.read.schema(captured.schema).parquet(f"{out_dir}/captured")

    targets = O.rollout_targets(manifest)
    restored = targets.join(captured, ["app", "version", "base_bucket"]).select(
        "app", "version", "bucket", "key", "body", "content_type", F.octet_length("body").cast("long").alias("size")
    )
    restored.write.parquet(f"{out_dir}/restored")
    return O.rollout_result(targets, spark.read.parquet(f"{out_dir}/restored"), objects)
