"""Object listings read straight from storage with Spark's ``binaryFile`` source.

A root folder holds one folder per bucket; everything below it is the object key. The result has
the shape of the object listing table (bucket, key, size, last_modified, body), so the object
operators run on it unchanged. Without ``with_body`` the content column is never selected, and the
source then reads only file metadata, not the files.

The source skips empty files and names starting with '_' or '.', as Hadoop listings do; a listing
exported as a table has no such gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_object_files(spark: SparkSession, root: str, path_glob: str | None = None, with_body: bool = False) -> DataFrame:
    """(bucket, key, size, last_modified[, body]) of every file under ``root``, recursively;
    ``path_glob`` keeps only file names matching it (for example ``*.json``)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    files = reader.load(root)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(root)
    root_uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString().rstrip("/")
    rel = F.expr(f"substr(path, {len(root_uri) + 2})")
    # Paths are URI-encoded; '+' is literal there, so it must not decode to a space.
    rel = F.coalesce(F.try_url_decode(F.replace(rel, F.lit("+"), F.lit("%2B"))), rel)
    cols = [
        F.substring_index("_rel", "/", 1).alias("bucket"),
        F.expr("substr(_rel, instr(_rel, '/') + 1)").alias("key"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("last_modified"),
    ]
    if with_body:
        cols.append(F.col("content").alias("body"))
    # A file directly under the root belongs to no bucket.
    return files.withColumn("_rel", rel).where(F.col("_rel").contains("/")).select(*cols)
