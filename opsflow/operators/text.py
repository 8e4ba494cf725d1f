"""Text objects: upper-case counts of arriving files, upper-cased build artifacts and start-up
scripts with marked blocks removed. All of it is JVM-side string work over whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.columns import strip_ws
from opsflow.functions.key_filter import keep_possible_matches
from opsflow.session import materialize

INBOX_BUCKET = "ops-inbox"
BLOCK_BEGIN = "# BEGIN-LAB"
BLOCK_END = "# END-LAB"


def _readable_texts(objects: DataFrame) -> DataFrame:
    """Objects whose body is valid UTF-8, with the body as text."""
    return objects.select("bucket", "key", F.col("body").cast("string").alias("text")).where(F.is_valid_utf8("text"))


def text_uppercase_count(objects: DataFrame, bucket: str = INBOX_BUCKET) -> DataFrame:
    """Code points with the Unicode Uppercase property in every readable file of the bucket, and
    the record emitted for it. Copies of a file count once; they are dropped after their texts are counted."""
    n = F.regexp_count("text", F.lit(r"\p{IsUppercase}")).cast("long")
    t = _readable_texts(objects.where(F.col("bucket") == bucket)).select("bucket", "key", n.alias("uppercase_count")).distinct()
    return t.select("*", F.to_json(F.struct(F.col("key").alias("FileName"), F.col("uppercase_count").alias("UppercaseCount"))).alias("json"))


def text_artifact_upper(jobs: DataFrame, objects: DataFrame) -> DataFrame:
    """For each build job (seq, _v parsed body) whose first input artifact is a readable '.txt'
    object, its text upper-cased (full Unicode mapping) into the first output artifact."""
    loc = "$[\"CodePipeline.job\"].data.{0}[0].location.s3Location.{1}"
    j = materialize(jobs.select(
        "seq",
        F.try_variant_get("_v", loc.format("inputArtifacts", "bucketName"), "string").alias("in_bucket"),
        F.try_variant_get("_v", loc.format("inputArtifacts", "objectKey"), "string").alias("in_key"),
        F.try_variant_get("_v", loc.format("outputArtifacts", "bucketName"), "string").alias("bucket"),
        F.try_variant_get("_v", loc.format("outputArtifacts", "objectKey"), "string").alias("key"),
    ).where(F.col("in_key").endswith(".txt")))
    # Only bodies that a job may name are moved.
    wanted = j.select(F.col("in_bucket").alias("bucket"), F.col("in_key").alias("key"))
    named = keep_possible_matches(objects.where(F.col("key").endswith(".txt")), wanted, ["bucket", "key"])
    t = _readable_texts(named.dropDuplicates(["bucket", "key"])).select(
        F.col("bucket").alias("in_bucket"), F.col("key").alias("in_key"), "text"
    )
    return j.join(t, ["in_bucket", "in_key"]).select("seq", "bucket", "key", F.upper("text").alias("body"))


def strip_blocks(text: str = "text", begin: str = BLOCK_BEGIN, end: str = BLOCK_END):
    """Remove every span from a begin marker line to the nearest following end marker line (each
    marker counts only when followed by a newline); an unclosed begin stays. Then trim."""
    import re

    rx = "(?s)" + re.escape(begin) + r"\n.*?" + re.escape(end) + r"\n"
    return strip_ws(F.regexp_replace(F.col(text), rx, ""))


def text_strip_blocks(templates: DataFrame) -> DataFrame:
    """Launch templates (resource_id, v parsed item): name and decoded start-up script with the
    marked blocks removed; a script that is not base64 of UTF-8 gives a null text."""
    raw = F.try_to_binary(F.try_variant_get("_v", "$.UserData", "string"), F.lit("base64"))
    decoded = raw.cast("string")
    t = templates.select(
        F.try_variant_get("_v", "$.LaunchTemplateName", "string").alias("name"),
        F.when(F.is_valid_utf8(decoded), decoded).alias("text"),
    )
    return t.select("name", strip_blocks("text").alias("text"))
