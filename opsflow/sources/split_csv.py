"""Plain CSV files read by many tasks each, also where quoted fields hold line breaks.

Spark cuts a text file into byte ranges and gives the lines that start in each. Whether such a range begins inside a
quoted field depends on everything before it. So a first pass notes for each range how it would end, and how many records
would start in it, in either case. Following these notes from range to range tells where each one really begins, and the
second pass cuts and parses the records. A record that crosses the end of a range is put together from its parts.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.session import scratch_path, ship_by_value

ship_by_value(__name__)

ROWS_PER_BATCH = 10_000
# Stands for a lone carriage return while a record is parsed; not a character that texts may hold.
_LONE_RETURN = "\uffff"
_BLANK = (b"", b"\r")
RANGE = ["path", "start"]
# A quote opens a field only at its start; inside, a doubled quote stands for one.
_QUOTED = rb'(?:[^"]++|"")*+'
_STAYS_OPEN = re.compile(rb"(?s)" + _QUOTED + rb"\Z")
_CLOSES = re.compile(rb"(?s)" + _QUOTED + rb'"[^,]*+,?')
_OPENS = re.compile(rb'(?s)(?:(?:"' + _QUOTED + rb'"[^,]*+|(?!")[^,]*+),)*+"' + _QUOTED + rb"\Z")


def ends_inside(line: bytes, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line, given whether one is at its start."""
    if b'"' not in line:
        return inside
    if inside:
        if _STAYS_OPEN.match(line):
            return True
        line = line[_CLOSES.match(line).end() :]
    return _OPENS.match(line) is not None


def parse_record(record: bytes) -> list[str]:
    """Fields of one record. Invalid UTF-8 becomes U+FFFD and CR LF a line feed."""
    csv.field_size_limit(sys.maxsize)
    text = record.removesuffix(b"\r").decode("utf-8", "replace").replace("\r\n", "\n").replace("\r", _LONE_RETURN)
    return [field.replace(_LONE_RETURN, "\r") for field in next(csv.reader([text]), [])]


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """The byte ranges of a task in order, each with the columns its lines share and the lines (the last column)."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for shared, own in groupby(rows, key=lambda row: row[:-1]):
        yield shared, map(itemgetter(-1), own)


def _note_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each range: whether it ends inside a field and how many records start in it, if it begins outside and if inside."""
    names = [*RANGE, "outside_ends", "outside_records", "inside_ends", "inside_records", "header"]
    for (path, start), lines in _ranges(batches):
        outside, inside, records, header = False, True, [0, 0], None
        for line in lines:
            if line not in _BLANK:
                records[0] += not outside
                records[1] += not inside
            if start == 0 and records[0] == 1:
                header = line if header is None else b"\n".join([header, line])
            outside, inside = ends_inside(line, outside), ends_inside(line, inside)
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (path, start, outside, records[0], inside, records[1])] + [pa.array([header], pa.binary())], names)


def _follow_ranges(notes: pd.DataFrame, headers: dict[str, str]) -> pd.DataFrame:
    """Where each range of a file really begins, the records before it, and the place of each wanted column."""
    notes = notes.sort_values("start", ignore_index=True)
    columns = {name: i for i, name in reversed(list(enumerate(parse_record(notes["header"][0] or b""))))}
    inside, before, out = False, 0, []
    for row in notes.itertuples():
        out.append((row.path, row.start, inside, before, [columns.get(h, -1) for h in headers.values()]))
        before += row.inside_records if inside else row.outside_records
        inside = row.inside_ends if inside else row.outside_ends
    return pd.DataFrame(out, columns=[*RANGE, "inside", "before", "places"])


def _fields(record: bytes, places: list[int]) -> list[str | None]:
    found = parse_record(record)
    return [found[i] if 0 <= i < len(found) else None for i in places]


def _cut_records(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Records that lie whole in a range, parsed, and the parts of others. Records are numbered from the header's 0."""
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
        rows.clear()
        return out

    for (path, start, inside, before, places), lines in _ranges(batches):
        number, parts, began_here = before - 1, [], False
        none = [None] * len(places)
        for line in lines:
            if not inside:
                if line in _BLANK:
                    continue
                number, parts, began_here = number + 1, [], True
            parts.append(line)
            inside = ends_inside(line, inside)
            if not inside and number:
                record = b"\n".join(parts)
                rows.append((path, number, *(_fields(record, places) if began_here else none), start, None if began_here else record, places, began_here))
                if len(rows) == ROWS_PER_BATCH:
                    yield batch()
        if inside and parts and number:
            rows.append((path, number, *none, start, b"\n".join(parts), places, False))
    if rows:
        yield batch()


def _parse_joined(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = zip(*(batch[c].to_pylist() for c in ("path", "line_no", "record", "places")), strict=True)
        rows = [(path, number, *_fields(record, places)) for path, number, record, places in columns]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def read_split_csv(spark: SparkSession, root: str, headers: dict[str, str]) -> DataFrame:
    """Records of all .csv files under ``root``: path, line_no and, by header name, the columns of ``headers`` (name to header).

    ``line_no`` counts records after the header from 1, blank lines left out. A missing column or field is null. Files are split like
    any text file (``spark.sql.files.maxPartitionBytes``). The records are stored once under the shared checkpoint
    folder. One row per range, about a millionth of the data, goes to all tasks.
    """
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.[cC][sS][vV]").option("lineSep", "\n").text(root)
    lines = files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary").alias("value"))
    notes = lines.mapInArrow(
        _note_ranges, "path string, start long, outside_ends boolean, outside_records long, inside_ends boolean, inside_records long, header binary"
    )
    begins = notes.groupBy("path").applyInPandas(lambda n: _follow_ranges(n, headers), "path string, start long, inside boolean, before long, places array<int>")
    placed = lines.join(F.broadcast(begins), RANGE).select(*RANGE, "inside", "before", "places", "value")

    texts = ", ".join(f"{name} string" for name in headers)
    arrow = [("path", pa.string()), ("line_no", pa.int64()), *((name, pa.string()) for name in headers)]
    parts = [("start", pa.int64()), ("part", pa.binary()), ("places", pa.list_(pa.int32())), ("whole", pa.bool_())]
    schema = f"path string, line_no long, {texts}, start long, part binary, places array<int>, whole boolean"
    stored = scratch_path(spark, "csv-records")
    placed.mapInArrow(lambda it: _cut_records(it, pa.schema([*arrow, *parts])), schema).write.partitionBy("whole").parquet(stored)
    records = spark.read.schema(schema).parquet(stored)
    joined = records.where("not whole").groupBy("path", "line_no").agg(
        F.array_sort(F.collect_list(F.struct("start", "part"))).alias("parts"), F.first("places").alias("places")
    )
    record = F.aggregate("parts", F.lit(None).cast("binary"), lambda acc, p: F.when(acc.isNull(), p["part"]).otherwise(F.concat(acc, F.lit(b"\n"), p["part"])))
    crossing = joined.select("path", "line_no", record.alias("record"), "places").mapInArrow(
        lambda it: _parse_joined(it, pa.schema(arrow)), f"path string, line_no long, {texts}"
    )
    return records.where("whole").select("path", "line_no", *headers).unionByName(crossing)
