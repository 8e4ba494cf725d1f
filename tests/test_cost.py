"""Billing ledger: hand-worked cases on small built lines, plus laws on the sample tables."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from opsflow.operators import cost as C
from opsflow.plans import cost as P
from opsflow.plans.cost_ledger import read_ledger, run_ledger_job

SCHEMA = (
    "object_key string, line_no long, line_item_id string, usage_account_id string, usage_start string, "
    "tag_name string, product_code string, usage_type string, resource_id string, unblended_cost string, "
    "currency_code string, pricing_currency string, delivered_at timestamp"
)
T0 = dt.datetime(2024, 1, 20, 12, 0, 0)


def line(key, n, cost, tag="web", product="x", usage="u", code="USD", pricing=None, at=T0):
    return (key, n, f"li-{n}", "acct", "2024-01-15", tag, product, usage, "r", cost, code, pricing, at)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_costs_are_parsed_exactly_and_zero_or_bad_ones_dropped(spark):
    key = "cur/20240115T000000Z/part-0.csv"
    costs = ["1.10", "2.20", "-0.30", "0", "", "abc", None, "NaN", "1,234.50", " 3.5", "1E-7", "0.0000000000", "+0.25", "12.5 "]
    df = frame(spark, [line(key, i + 1, c) for i, c in enumerate(costs)])
    got = {r.line_no: r.cost for r in C.cost_clean(df).collect()}
    assert got == {
        1: Decimal("1.1"), 2: Decimal("2.2"), 3: Decimal("-0.3"), 10: Decimal("3.5"),
        11: Decimal("1E-7"), 13: Decimal("0.25"), 14: Decimal("12.5"),
    }
    reasons = {r.line_no: r.reason for r in C.cost_scan_rejects(df).collect()}
    assert reasons == {4: "zero_cost", 5: "empty_cost", 6: "unparsable_cost", 7: "empty_cost", 8: "unparsable_cost",
                       9: "unparsable_cost", 12: "zero_cost"}
    total = C.cost_by_usage(df).agg(F.sum("cost")).first()[0]
    assert total == Decimal("19.2500001")


def test_a_group_that_nets_to_zero_stays(spark):
    key = "cur/20240115T000000Z/part-0.csv"
    rows = C.cost_by_usage(frame(spark, [line(key, 1, "5"), line(key, 2, "-5")])).collect()
    assert [(r.tag, r.cost) for r in rows] == [("web", Decimal(0))]


def test_missing_dimensions_get_defaults_and_others_stay_verbatim(spark):
    key = "cur/20240115T000000Z/part-0.csv"
    df = frame(spark, [line(key, 1, "1", tag="", product=None, usage=""), line(key, 2, "1", tag=" Web ", product="Ä")])
    got = sorted((r.tag, r.product, r.usage_type) for r in C.cost_clean(df).collect())
    assert got == [(" Web ", "Ä", "u"), ("Untagged", "UnknownProduct", "UnknownUsageType")]


def test_report_dates_come_from_the_first_key_segment(spark):
    keys = {
        "cur/20240231T000000Z/a.csv": (None, "invalid_date"),
        "cur/no-date/a.csv": (None, "no_date_segment"),
        "cur/20240115T999999Z/a.csv": (dt.date(2024, 1, 15), None),
        "cur/20240116T000000Z/20240231T000000Z/a.csv": (dt.date(2024, 1, 16), None),
        "cur/20240231T000000Z/20240116T000000Z/a.csv": (None, "invalid_date"),
    }
    df = frame(spark, [line(k, 1, "1") for k in keys])
    got = {r.object_key: (r.report_date, r.reject_reason) for r in C.cost_report_date(df).collect()}
    assert got == keys


def test_currency_probe_reads_ten_lines_and_never_falls_back_from_an_empty_column(spark):
    late = "cur/20240115T000000Z/late.csv"
    empty = "cur/20240115T000000Z/empty.csv"
    fallback = "cur/20240115T000000Z/fallback.csv"
    rows = [line(late, n, "1", code="" if n <= 10 else "EUR") for n in range(1, 13)]
    rows += [line(late, 3, "1", code="")]  # a repeated line
    rows += [line(empty, n, "1", code="", pricing="USD") for n in range(1, 4)]
    rows += [line(fallback, n, "0", code=None, pricing="" if n == 1 else "BRL") for n in range(1, 4)]
    got = {r.object_key: r.currency for r in C.cost_currency(frame(spark, rows)).collect()}
    assert got == {late: None, empty: None, fallback: "BRL"}


def test_upsert_replaces_whole_tag_date_groups(spark):
    old_key, new_key = "cur/20240110T000000Z/a.csv", "cur/20240110T000000Z/b.csv"
    old = [line(old_key, 1, "1", tag="web", product="x"), line(old_key, 2, "2", tag="web", product="y"),
           line(old_key, 3, "3", tag="db", product="x")]
    new = [line(new_key, 1, "9", tag="web", product="x", at=T0 + dt.timedelta(days=1))]
    ledger = C.ledger_from_updates(C.ledger_updates(frame(spark, old)))
    updates = C.ledger_updates(frame(spark, new))
    once = C.ledger_upsert(ledger, updates)
    got = sorted((r.tag, r.product, r.cost) for r in once.collect())
    assert got == [("db", "x", Decimal(3)), ("web", "x", Decimal(9))]
    twice = C.ledger_upsert(once, updates)
    assert sorted(map(tuple, twice.select(*C.LEDGER_COLUMNS).collect())) == sorted(map(tuple, once.select(*C.LEDGER_COLUMNS).collect()))


def test_retention_keeps_the_cutoff_day_future_days_and_unreadable_dates(spark):
    rows = [("t", dt.date(2024, 1, 1)), ("t", dt.date(2023, 12, 31)), ("t", dt.date(2024, 3, 1)), ("t", None)]
    df = spark.createDataFrame(rows, "tag string, report_date date")
    got = sorted((r.report_date or dt.date.min) for r in C.ledger_retain(df, "2024-01-31", 30).collect())
    assert got == [dt.date.min, dt.date(2024, 1, 1), dt.date(2024, 3, 1)]
    assert C.retention_days("0") == 30 and C.retention_days("-4") == 30 and C.retention_days("x") == 30
    assert C.retention_days("7") == 7


def test_rollup_tag_rows_equal_the_sum_of_their_breakdown(spark, sf01):
    r = P.cost_rollup(spark, sf01)
    usage = r.where("level = 'usage'").groupBy("object_key", "report_date", "tag").agg(F.sum("cost").alias("s"))
    tags = r.where("level = 'tag'").select("object_key", "report_date", "tag", "cost")
    assert usage.join(tags, ["object_key", "report_date", "tag"], "full").where("s <> cost OR s IS NULL OR cost IS NULL").count() == 0


def test_export_then_import_gives_back_the_ledger(spark, data_root):
    d = f"{data_root}/sf0.1"
    ledger = P.retained_ledger(spark, d)
    back = C.ledger_import(C.ledger_export(ledger)).select(*C.LEDGER_COLUMNS)
    a = ledger.select(*C.LEDGER_COLUMNS)
    assert a.count() == back.count() > 0
    assert a.exceptAll(back).count() == 0 and back.exceptAll(a).count() == 0


def test_import_fails_on_a_corrupt_document(spark):
    docs = spark.createDataFrame([("web", '{"2024-01-01": {"TotalUnblendedCost": "1"'), ], "tag string, json string")
    try:
        C.ledger_import(docs).collect()
    except Exception:
        return
    raise AssertionError("a corrupt document must fail the import")


def test_job_resumes_and_a_rerun_changes_nothing(spark, data_root, tmp_path):
    d = f"{data_root}/sf0.1"
    lines = P._lines(spark, d)
    keys = sorted(r.object_key for r in lines.select("object_key").distinct().collect())
    first = lines.where(F.col("object_key").isin(keys[: len(keys) // 2]))
    state = str(tmp_path / "ledger")
    run_ledger_job(spark, first, state, P.AS_OF, P.DAYS)
    run_ledger_job(spark, lines, state, P.AS_OF, P.DAYS)
    summary = run_ledger_job(spark, lines, state, P.AS_OF, P.DAYS).first()
    assert summary.files_accepted == 0
    got = read_ledger(spark, state)
    exp = P.retained_ledger(spark, d)
    assert got.count() == exp.count() > 0
    assert got.exceptAll(exp).count() == 0


def _report_lines(spark, rows):
    from opsflow.plans.cost_ledger import LINE_SCHEMA

    full = [(key, no, tag, "compute", "hours", cost, currency, None, dt.datetime(2026, 3, day)) for key, no, tag, cost, currency, day in rows]
    return spark.createDataFrame(full, LINE_SCHEMA)


def test_a_file_in_two_parts_gives_the_ledger_of_the_whole(spark, tmp_path):
    key = "r-20260310T000000Z.csv"
    rows = [(key, 1, "a", "10", "USD", 11), (key, 2, "a", "5", "USD", 11), (key, 3, "b", "7", "USD", 11)]
    ledger = lambda d: sorted((r["tag"], r["cost"]) for r in read_ledger(spark, d).collect())
    run_ledger_job(spark, _report_lines(spark, rows), str(tmp_path / "whole"), "2026-03-12")
    for part in (rows[:1], rows[1:], rows[:2]):
        run_ledger_job(spark, _report_lines(spark, part), str(tmp_path / "parts"), "2026-03-12")
    assert ledger(str(tmp_path / "parts")) == ledger(str(tmp_path / "whole")) == [("a", 15), ("b", 7)]


def test_a_file_delivered_again_replaces_its_old_lines(spark, tmp_path):
    key, other = "r-20260310T000000Z.csv", "s-20260311T000000Z.csv"
    ledger = lambda: sorted((r["tag"], str(r["report_date"]), r["cost"]) for r in read_ledger(spark, str(tmp_path)).collect())
    run = lambda rows: run_ledger_job(spark, _report_lines(spark, rows), str(tmp_path), "2026-03-14").first()
    run([(key, 1, "a", "10", "USD", 11), (key, 2, "a", "10", "USD", 11), (key, 3, "b", "4", "USD", 11), (other, 1, "a", "8", "USD", 12)])
    again = [(key, n, "a", "1", "USD", 13) for n in (1, 2, 3)]
    run(again[:2])
    run(again)
    # A tag that the new delivery lacks keeps its cost.
    want = [("a", "2026-03-10", 3), ("a", "2026-03-11", 8), ("b", "2026-03-10", 4)]
    assert ledger() == want
    # The old delivery arrives late, and both come once more in one run: nothing changes.
    run([(key, 1, "a", "10", "USD", 11), (key, 2, "a", "10", "USD", 11), *again])
    assert ledger() == want
    # Other contents under the same delivery time: the file was written again, and is shorter now.
    run([(key, 1, "a", "2", "USD", 13)])
    assert ledger() == [("a", "2026-03-10", 2), *want[1:]]


def test_a_run_reads_only_the_buckets_and_runs_of_files_it_continues(spark, tmp_path):
    from opsflow.plans import cost_ledger as L

    state = str(tmp_path)
    day = lambda n, line: (f"r{n}-20260310T000000Z.csv", line, "a", "1", "USD", 11)
    for n in range(4):
        run_ledger_job(spark, _report_lines(spark, [day(n, 1), day(n + 10, 1)]), state, "2026-03-14")
    begun = L.known_deliveries(spark, state).where("object_key like 'r2-%'")
    lines = L.stored_lines(spark, state, begun)
    assert [r["object_key"] for r in lines.collect()] == ["r2-20260310T000000Z.csv"]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*bucket[^]]* = \d+[^]]*batch[^]]* >= 3", plan)
    assert L.stored_lines(spark, state, begun.limit(0)).count() == 0


def test_only_lines_that_can_reach_the_ledger_are_added_up(spark, tmp_path, monkeypatch):
    key = lambda n: f"cur/20240115T0{n}0000Z/part-0.csv"
    at = lambda n: T0 + dt.timedelta(hours=n)
    rows = [line(key(n), k, str(n), tag=tag, at=at(n)) for n in range(1, 6) for k, tag in enumerate(["web", "db", None], 1)]
    # The last file has no cost for "web", so it replaces that of "db" only.
    rows += [line(key(6), 1, "0", tag="web", at=at(6)), line(key(6), 2, "7", tag="db", at=at(6)), line(key(6), 2, "7", tag="db", at=at(6))]
    added = []

    def updates(lines, add_up=C.delivery_updates):
        added.append({(r.object_key, r.line_no) for r in lines.collect()})
        return add_up(lines)

    monkeypatch.setattr(C, "delivery_updates", updates)
    run_ledger_job(spark, frame(spark, rows), str(tmp_path), "2024-01-31")
    assert added == [{(key(5), 1), (key(5), 3), (key(6), 2)}]
    assert {r.tag: r.cost for r in read_ledger(spark, str(tmp_path)).collect()} == {"web": 5, "Untagged": 5, "db": 7}


def test_run_summaries_count_their_own_tags_and_keep_the_first_currency(spark, tmp_path):
    runs = [
        [("r-20260310T000000Z.csv", 1, "a", "10", None, 11), ("r-20260310T000000Z.csv", 2, "b", "10", None, 11)],
        [("r-20260311T000000Z.csv", 1, "a", "10", "USD", 12)],
        [("r-20260312T000000Z.csv", 1, "c", "10", "EUR", 13)],
        [],
    ]
    got = [run_ledger_job(spark, _report_lines(spark, rows), str(tmp_path), "2026-03-14").first() for rows in runs]
    assert [(r["tags_updated"], r["currency_code"]) for r in got] == [(2, None), (1, "USD"), (1, "USD"), (0, "USD")]


def test_only_one_whole_json_value_counts(spark):
    from opsflow.functions.columns import json_value

    texts = ['{"a":1}', '{"a":1,"a":2}', '{"a":1} x', '{"a":1}{', "", "1,2", '{"a":1}] x', "1],0", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.to_json(json_value("t"))).collect()]
    assert got == ['{"a":1}', '{"a":2}'] + [None] * 7


@pytest.mark.parametrize("text", ["", '{"2026-03-01":{}} x'])
def test_a_corrupt_ledger_document_fails_the_import(spark, text):
    with pytest.raises(Exception, match="corrupt ledger document"):
        C.ledger_import(spark.createDataFrame([("a", text)], "tag string, json string")).collect()
