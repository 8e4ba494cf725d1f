"""Reports delivered again: costs replaced tag by tag, once per delivery. The files are made up for the tests."""

import datetime as dt
import gzip
from collections import defaultdict
from decimal import Decimal

from opsflow.operators import cost as C
from opsflow.plans import cost as P
from opsflow.plans.redelivery import run_redelivery
from opsflow.sources.billing_files import scan_report_files


def _file(key, day, rows, damaged=False):
    body = "\n".join(["lineItem/UnblendedCost,resourceTags/user:Name", *(f"{cost},{tag}" for tag, cost in rows)]).encode()
    body = gzip.compress(body)[:-9] if damaged else gzip.compress(body) if key.endswith(".gz") else body
    return key, dt.datetime(2026, 4, day), bytearray(body)


def _costs(df):
    return {(r["report"], r["tag"]): (int(r["cost"]), r["delivered_key"].split("T")[1], r["stale"]) for r in df.collect()}


def test_each_tag_keeps_the_costs_of_its_last_delivery(spark, tmp_path):
    files = [
        _file("r/20260401T010000Z.csv", 2, [("a", 10), ("a", 10), ("b", 5)]),
        _file("r/20260401T020000Z.csv", 3, [("a", 1), ("a", 1), ("a", 1)]),
        _file("r/20260401T030000Z.csv.gz", 4, [("a", 99)], damaged=True),
        _file("r/20260402T010000Z.csv", 2, [("a", 7), ("c", 2), ("c", -2)]),
        _file("r/undated.csv", 5, [("a", 1)]),
    ]
    want = {
        ("r/20260401", "a"): (3, "020000Z.csv", False),
        ("r/20260401", "b"): (5, "010000Z.csv", True),
        ("r/20260402", "a"): (7, "010000Z.csv", False),
        ("r/20260402", "c"): (0, "010000Z.csv", False),
    }
    frame = lambda rows: spark.createDataFrame(rows, "object_key string, delivered_at timestamp, body binary")
    assert _costs(run_redelivery(spark, frame(files), str(tmp_path / "at once"))) == want
    # In any order and any number of runs, also when some come twice.
    for part in (files[1:2], files[3:], files[:4]):
        last = run_redelivery(spark, frame(part), str(tmp_path / "in parts"))
    assert _costs(last) == want
    rejects = spark.read.parquet(str(tmp_path / "in parts" / "rejects")).collect()
    assert sorted(r["reason"] for r in rejects) == ["no_date_segment", "unreadable"]
    # The newest file delivered again unchanged changes no cost.
    again = [_file("r/20260401T020000Z.csv", 9, [("a", 1), ("a", 1), ("a", 1)])]
    assert _costs(run_redelivery(spark, frame(again), str(tmp_path / "in parts"))) == want


def test_the_job_equals_a_walk_through_the_deliveries(spark, sf01):
    files = spark.read.parquet(f"{sf01}/report_files.parquet")
    lines = scan_report_files(files)
    damaged = {r["object_key"] for r in lines.where("problem is not null").collect()}
    clean = defaultdict(lambda: defaultdict(lambda: defaultdict(Decimal)))
    for r in C.cost_clean(lines.where("problem is null")).collect():
        clean[r["object_key"]][r["tag"]][r["product"], r["usage_type"]] += r["cost"]
    state, newest = {}, {}
    for r in files.join(C.cost_report_date(files).where("reject_reason is null"), "object_key").orderBy("delivered_at", "object_key").drop("body").collect():
        key = r["object_key"]
        if key not in damaged:
            report = key.split(f"{r['report_date']:%Y%m%d}T")[0] + f"{r['report_date']:%Y%m%d}"
            newest[report] = key
            state |= {(report, tag): (key, costs) for tag, costs in clean[key].items()}
    want = {(report, tag, *use, key, cost, key != newest[report]) for (report, tag), (key, costs) in state.items() for use, cost in costs.items()}
    assert {tuple(r) for r in P.report_redelivery_job(spark, sf01).collect()} == want
