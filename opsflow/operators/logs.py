"""Logs and load-test results.

* ``log_events`` (log_group, log_stream, event_id, ts_ms, ingestion_ms, message): exported log events;
  an event exported twice is the same row twice.
* ``run_log_lines`` (run_id, line_no, line): load-test run logs with periodic summariser lines.
* ``test_samples`` (run_id, label, ts_ms, elapsed_ms, latency_ms, response_code, success, bytes,
  thread_name): raw samples of the same runs.

All summaries are partial aggregates or mergeable sketches, so a hot run, label or log group is
combined map-side and never gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.columns import trim_text

SUMMARY_MARKER = "INFO o.a.j.r.Summariser: summary "
# Summariser totals: "summary = N in HH:MM:SS = R/s Avg: A Min: B Max: C Err: E (P%)";
# increments add "Active: X Started: Y Finished: Z". White space between tokens may vary.
_NUM = r"([0-9]+)"
_REAL = r"([0-9]+(?:\.[0-9]+)?)"
SUMMARY_BODY = (
    rf"\s+{_NUM}\s+in\s+([0-9]+):([0-9]+):([0-9]+)\s+=\s+{_REAL}/s\s+Avg:\s+{_NUM}\s+Min:\s+{_NUM}"
    rf"\s+Max:\s+{_NUM}\s+Err:\s+{_NUM}\s+\(\s*{_REAL}%\)"
)
FINAL_RX = r"summary\s+=" + SUMMARY_BODY
INCREMENTAL_RX = r"summary\s+\+" + SUMMARY_BODY + rf"\s+Active:\s+{_NUM}\s+Started:\s+{_NUM}\s+Finished:\s+{_NUM}"

PERCENTILES = (0.90, 0.95, 0.99)
PERCENTILE_ACCURACY = 10_000

ERROR_MARKERS = ("ERROR", "Traceback")
TRACEBACK = "Traceback (most recent call last):"

# Response times up to which a user is satisfied, and up to which they tolerate the wait.
SATISFIED_MS = 500
TOLERATED_MS = 1500


def _groups(line: Column, rx: str, n: int) -> Column:
    """The ``n`` groups of the first match of ``rx`` as an array, found with one extraction and one
    rewrite instead of one regex evaluation per group."""
    joined = "\u0001".join(f"${i}" for i in range(1, n + 1))
    return F.split(F.regexp_replace(F.regexp_extract(line, rx, 0), rx, joined), "\u0001")


def _summary_columns(line: Column) -> list[Column]:
    """Typed metrics of a summariser line. Only lines holding the summariser marker reach a regex."""
    is_summary = line.contains(SUMMARY_MARKER)
    kind = F.when(line.contains("summary ="), F.lit("final")).when(line.contains("summary +"), F.lit("incremental"))
    final = is_summary & (kind == "final") & line.rlike(FINAL_RX)
    incr = is_summary & (kind == "incremental") & line.rlike(INCREMENTAL_RX)
    groups = F.when(final, _groups(line, FINAL_RX, 10)).when(incr, _groups(line, INCREMENTAL_RX, 13))

    def grp(i: int) -> Column:
        return F.try_element_at(groups, F.lit(i))

    seconds = grp(2).cast("long") * 3600 + grp(3).cast("long") * 60 + grp(4).cast("long")
    return [
        F.substring_index(line, " INFO", 1).alias("logged_at"),
        kind.alias("type"),
        grp(1).cast("long").alias("samples"),
        seconds.alias("seconds"),
        grp(5).cast("double").alias("throughput"),
        grp(6).cast("long").alias("avg_ms"),
        grp(7).cast("long").alias("min_ms"),
        grp(8).cast("long").alias("max_ms"),
        grp(9).cast("long").alias("errors"),
        grp(10).cast("double").alias("error_pct"),
        F.when(final, F.lit(0)).when(incr, grp(11)).cast("long").alias("active"),
        F.when(incr, grp(12)).cast("long").alias("started"),
        F.when(incr, grp(13)).cast("long").alias("finished"),
    ]


SUMMARY_FIELDS = [
    "logged_at", "type", "samples", "seconds", "throughput", "avg_ms", "min_ms", "max_ms",
    "errors", "error_pct", "active", "started", "finished",
]


def loadtest_summaries(lines: DataFrame) -> DataFrame:
    """One typed row per summariser line; a line that does not parse keeps its type, metrics null."""
    # Copies of a line are equal in every column: filter first, then a hash distinct drops them.
    s = lines.where(F.col("line").contains(SUMMARY_MARKER)).select("run_id", "line_no", "line").distinct()
    return s.select("run_id", "line_no", *_summary_columns(F.col("line")))


LATEST_FIELDS = ["line_no", "type", "samples", "seconds", "throughput", "avg_ms", "errors", "error_pct", "active"]


def loadtest_latest(lines: DataFrame) -> DataFrame:
    """Each run's summary line with the highest line number (no fallback when it is malformed), or a
    'waiting' row with the run's line count when it has none yet. One aggregate per run."""
    is_summary = F.col("line").contains(SUMMARY_MARKER)
    # Parsed before copies are dropped (a copy parses the same), so only metrics are shuffled.
    fields = [c for c in _summary_columns(F.col("line"))]
    parsed = lines.select("run_id", "line_no", is_summary.alias("_s"), *fields).select(
        "run_id", "line_no", "_s", *[c for c in LATEST_FIELDS if c != "line_no"]
    ).distinct()
    latest = F.max_by(F.struct(*LATEST_FIELDS), F.when(F.col("_s"), F.col("line_no")))
    agg = parsed.groupBy("run_id").agg(latest.alias("_l"), F.count("*").alias("_n"))
    has = F.col("_l").isNotNull()
    return agg.select(
        "run_id",
        F.when(has, F.lit("ok")).otherwise(F.lit("waiting")).alias("status"),
        F.when(~has, F.col("_n")).cast("long").alias("line_count"),
        *[F.col(f"_l.{c}").alias(c) for c in LATEST_FIELDS],
    )


def loadtest_report(samples: DataFrame) -> DataFrame:
    """Statistics per (run, label) and per run: counts, duration, throughput, times and errors."""
    agg = samples.groupingSets([["run_id", "label"], ["run_id"]], "run_id", "label").agg(
        F.count("*").alias("samples"),
        F.count_if(~F.col("success")).alias("errors"),
        ((F.max("ts_ms") - F.min("ts_ms")) / F.lit(1000.0)).alias("duration_s"),
        F.avg("elapsed_ms").cast("double").alias("avg_ms"),
        F.min("elapsed_ms").alias("min_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        F.grouping_id().alias("_gid"),
    )
    return agg.select(
        "run_id",
        "label",
        F.when(F.col("_gid") == 0, F.lit("label")).otherwise(F.lit("run")).alias("level"),
        F.col("samples").cast("long").alias("samples"),
        F.col("errors").cast("long").alias("errors"),
        (F.lit(100.0) * F.col("errors") / F.col("samples")).alias("error_pct"),
        "duration_s",
        F.when(F.col("duration_s") != 0, F.col("samples") / F.col("duration_s")).alias("throughput"),
        "avg_ms",
        F.col("min_ms").cast("long").alias("min_ms"),
        F.col("max_ms").cast("long").alias("max_ms"),
    )


def loadtest_percentiles(samples: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 90th, 95th and 99th percentile response times per run and label (a mergeable
    sketch with rank error about 1/accuracy of the group size)."""
    q = F.percentile_approx("elapsed_ms", list(PERCENTILES), accuracy)
    agg = samples.groupBy("run_id", "label").agg(F.count("elapsed_ms").alias("samples"), q.alias("_q"))
    return agg.select(
        "run_id",
        "label",
        F.col("samples").cast("long").alias("samples"),
        *[F.col("_q")[i].cast("long").alias(f"p{int(round(p * 100))}_ms") for i, p in enumerate(PERCENTILES)],
    )


def log_harvest(logs: DataFrame, groups: Sequence[str], since_ms: int, terms: Sequence[str]) -> DataFrame:
    """Events of the given groups at or after ``since_ms`` whose message holds every term
    (case-sensitive); an event exported twice counts once. Group and time filters reach the scan."""
    cond = F.col("log_group").isin(*groups) & (F.col("ts_ms") >= F.lit(since_ms))
    for t in terms:
        cond = cond & F.col("message").contains(t)
    # Copies of an event are equal in every column, so a hash distinct drops them.
    return logs.where(cond).select("log_group", "event_id", "log_stream", "ts_ms", "message").distinct()


def is_error(message: Column) -> Column:
    out = F.lit(False)
    for m in ERROR_MARKERS:
        out = out | message.contains(m)
    return out


def event_time(ts_ms: str = "ts_ms") -> Column:
    return F.timestamp_millis(F.col(ts_ms))


def log_error_counts(logs: DataFrame) -> DataFrame:
    """Events and error events per log group and UTC hour; an event exported twice counts once."""
    # Copies of an event are equal in every column: reduce each event to what is counted, then a
    # hash distinct drops the copies without shuffling message text.
    d = logs.select(
        "event_id", "log_group", F.date_trunc("hour", event_time()).alias("hour"), is_error(F.col("message")).alias("_err")
    ).distinct()
    return d.groupBy("log_group", "hour").agg(
        F.count("*").alias("events"), F.count_if("_err").alias("errors")
    ).select("log_group", "hour", F.col("events").cast("long"), F.col("errors").cast("long"))


def loadtest_error_codes(samples: DataFrame) -> DataFrame:
    """Failed samples per run, label and response code (null counts as ''), with their share of the label's failed
    samples and of all its samples. A label without failures gives no row."""
    codes = samples.groupBy("run_id", "label", F.coalesce("response_code", F.lit("")).alias("response_code")).agg(
        F.count_if(~F.col("success")).alias("errors"), F.count("*").alias("_n")
    )
    totals = codes.groupBy("run_id", "label").agg(F.sum("errors").alias("_errors"), F.sum("_n").alias("_samples"))
    return codes.where("errors > 0").join(totals, ["run_id", "label"]).select(
        "run_id",
        "label",
        "response_code",
        "errors",
        (F.lit(100.0) * F.col("errors") / F.col("_errors")).alias("pct_of_errors"),
        (F.lit(100.0) * F.col("errors") / F.col("_samples")).alias("pct_of_samples"),
    )


def loadtest_apdex(samples: DataFrame, satisfied_ms: int = SATISFIED_MS, tolerated_ms: int = TOLERATED_MS) -> DataFrame:
    """Satisfaction score per run and label, from 0 to 1: successful samples count in full up to ``satisfied_ms`` and
    half up to ``tolerated_ms``; slower, failed and untimed samples count as nothing."""
    ok, elapsed = F.col("success"), F.col("elapsed_ms")
    counts = samples.groupBy("run_id", "label").agg(
        F.count_if(ok & (elapsed <= satisfied_ms)).alias("satisfied"),
        F.count_if(ok & (elapsed > satisfied_ms) & (elapsed <= tolerated_ms)).alias("tolerated"),
        F.count("*").alias("_n"),
    )
    return counts.select(
        "run_id",
        "label",
        "satisfied",
        "tolerated",
        (F.col("_n") - F.col("satisfied") - F.col("tolerated")).alias("frustrated"),
        ((F.col("satisfied") + F.col("tolerated") / 2) / F.col("_n")).alias("apdex"),
    )


def loadtest_timeline(samples: DataFrame) -> DataFrame:
    """Each run minute by minute (UTC): samples, errors, mean time, active threads and bytes."""
    minute = F.date_trunc("minute", event_time()).alias("minute")
    return samples.groupBy("run_id", minute).agg(
        F.count("*").alias("samples"),
        F.count_if(~F.col("success")).alias("errors"),
        F.avg("elapsed_ms").alias("avg_ms"),
        F.count_distinct("thread_name").alias("threads"),
        F.sum("bytes").alias("bytes"),
    )


def log_exceptions(logs: DataFrame) -> DataFrame:
    """Exceptions per log group: the last line of each traceback, how often it occurred, and when first and last.

    Each event is cut down to that line before copies of exported events are dropped."""
    last_line = trim_text(F.substring_index(trim_text("message"), "\n", -1))
    events = logs.where(F.col("message").contains(TRACEBACK)).select("event_id", "log_group", last_line.alias("error"), "ts_ms")
    return events.distinct().groupBy("log_group", "error").agg(
        F.count("*").alias("events"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms")
    )
