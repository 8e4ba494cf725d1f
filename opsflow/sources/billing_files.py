"""Billing report files (cost-and-usage CSV, plain or gzip) read by header name.

Report files do not share one column order, fields may hold line breaks, and a gzip file may arrive broken. So a gzip
file, or one given as a row, is read as a whole by one task: first through to its end, then record by record. A file
that can't be read to its end gives no lines but one row with the problem, and the other files are not affected.
"""

from __future__ import annotations

import csv
import gzip
import io
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.session import ship_by_value
from opsflow.sources.split_csv import read_split_csv

ship_by_value(__name__)

# Report headers of the columns a billing line carries; the tag column is configurable.
TAG_HEADER = "resourceTags/user:Name"
REPORT_HEADERS = {
    "line_item_id": "identity/LineItemId",
    "usage_account_id": "lineItem/UsageAccountId",
    "usage_start": "lineItem/UsageStartDate",
    "product_code": "lineItem/ProductCode",
    "usage_type": "lineItem/UsageType",
    "resource_id": "lineItem/ResourceId",
    "unblended_cost": "lineItem/UnblendedCost",
    "currency_code": "lineItem/CurrencyCode",
    "pricing_currency": "pricing/currency",
}
ROWS_PER_BATCH = 10_000
READ_BYTES = 1 << 20
# Stands for a lone carriage return while a file is parsed; not a character that texts may hold.
_LONE_RETURN = "\uffff"


def _open(key: str, body: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(body)) if key.lower().endswith(".gz") else io.BytesIO(body)


def _problem(key: str, body: bytes) -> str | None:
    """Why a file can't be read to its end, if so."""
    try:
        with _open(key, body) as stream:
            while stream.read(READ_BYTES):
                pass
    except (EOFError, OSError, zlib.error) as e:
        return f"unreadable_file: {e}"
    return None


def _records(key: str, body: bytes) -> Iterator[list[str]]:
    """The records of a readable file. Invalid UTF-8 becomes U+FFFD and CR LF a line feed; blank lines are left out."""
    csv.field_size_limit(sys.maxsize)
    with io.TextIOWrapper(_open(key, body), encoding="utf-8", errors="replace", newline="\n") as lines:
        plain = (line.replace("\r\n", "\n").replace("\r", _LONE_RETURN) for line in lines)
        for record in csv.reader(plain):
            if record:
                yield [field.replace(_LONE_RETURN, "\r") for field in record]


def _scan(batches: Iterator[pa.RecordBatch], headers: dict[str, str]) -> Iterator[pa.RecordBatch]:
    names = ["object_key", "line_no", *headers, "problem"]
    schema = pa.schema([(n, pa.int64() if n == "line_no" else pa.string()) for n in names])
    for batch in batches:
        for key, body in zip(batch["object_key"].to_pylist(), batch["body"], strict=True):
            body = body.as_py() or b""
            if problem := _problem(key, body):
                yield pa.RecordBatch.from_pylist([{"object_key": key, "problem": problem}], schema)
                continue
            records = _records(key, body)
            columns = {name: i for i, name in reversed(list(enumerate(next(records, []))))}
            places = {name: columns.get(header) for name, header in headers.items()}
            rows = []
            for n, record in enumerate(records, 1):
                fields = {name: record[i] for name, i in places.items() if i is not None and i < len(record)}
                rows.append({"object_key": key, "line_no": n, **fields})
                if len(rows) == ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def scan_report_files(files: DataFrame, tag_header: str = TAG_HEADER) -> DataFrame:
    """Lines of report files given as rows (object_key, body); a key ending in .gz, in any case, means gzip.

    ``line_no`` counts records after the header from 1. An empty field gives '', a column or field that is missing
    gives null, and surplus fields are ignored. For a file that can't be read there is one row with only its
    key and the ``problem``, which is null otherwise.
    """
    headers = {"tag_name": tag_header, **REPORT_HEADERS}
    schema = ", ".join(["object_key string", "line_no long", *(f"{name} string" for name in headers), "problem string"])
    return files.select("object_key", "body").mapInArrow(lambda batches: _scan(batches, headers), schema)


def read_report_files(spark: SparkSession, root: str, tag_header: str = TAG_HEADER) -> DataFrame:
    """Billing lines of every report file (.csv or .csv.gz) under ``root``, unreadable files included as problems.

    ``object_key`` is the path under ``root`` and ``delivered_at`` the file's modification time. Plain files are read
    by many tasks each (see :mod:`opsflow.sources.split_csv`); a gzip file can only be read by one.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    top = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")
    key = F.when(F.startswith("path", F.lit(f"{top}/")), F.expr(f"substr(path, {len(top) + 2})")).otherwise(F.col("path"))
    packed = found.where(F.lower("path").endswith(".csv.gz"))
    lines = scan_report_files(packed.select(key.alias("object_key"), F.col("content").alias("body")), tag_header)
    plain = read_split_csv(spark, root, {"tag_name": tag_header, **REPORT_HEADERS})
    # Here, Spark gives paths as URIs.
    decoded = F.regexp_replace(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "^file:///", "file:/")
    plain = plain.withColumn("path", decoded).withColumn("object_key", key).drop("path").withColumn("problem", F.lit(None).cast("string"))
    times = found.select(key.alias("key"), F.col("modificationTime").alias("delivered_at"))
    return lines.unionByName(plain).join(times, F.col("object_key") == F.col("key")).drop("key")
