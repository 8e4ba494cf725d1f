"""Billing report files read by header name equal the lines they were written from."""

import csv
import datetime as dt
import decimal
import gzip
import os


from opsflow.operators import cost as C
from opsflow.plans.cost_ledger import read_ledger, run_report_intake
from opsflow.sources.billing_files import REPORT_HEADERS, TAG_HEADER, read_report_files

HEADERS = {"tag_name": TAG_HEADER, **REPORT_HEADERS}


def write_reports(spark, tables_dir, root):
    """One CSV file per object key, columns in an order that differs from file to file; a file
    lacks a currency column when every line of it holds null there."""
    lines = spark.read.parquet(f"{tables_dir}/cur_lines.parquet").dropDuplicates(["object_key", "line_no"])
    rows = sorted((r.asDict() for r in lines.collect()), key=lambda r: (r["object_key"], r["line_no"]))
    files = {}
    for r in rows:
        files.setdefault(r["object_key"], []).append(r)
    for i, (key, file_rows) in enumerate(sorted(files.items())):
        cols = [c for c in HEADERS if not (c in ("currency_code", "pricing_currency") and all(r[c] is None for r in file_rows))]
        cols = cols[i % len(cols):] + cols[: i % len(cols)]
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        opener = gzip.open if key.endswith(".gz") else open
        with opener(path, "wt", newline="", encoding="utf-8") as f:
            w = csv.writer(f)
            w.writerow([HEADERS[c] for c in cols])
            for r in file_rows:
                w.writerow(["" if r[c] is None else r[c] for c in cols])
        delivered = max(r["delivered_at"] for r in file_rows).replace(tzinfo=dt.timezone.utc)
        os.utime(path, (delivered.timestamp(), delivered.timestamp()))
    return lines


def test_report_files_give_the_ledger_of_their_lines(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    table_lines = write_reports(spark, tables, str(tmp_path))
    file_lines = read_report_files(spark, str(tmp_path))
    assert sorted(r.object_key for r in file_lines.select("object_key").distinct().collect()) == sorted(
        r.object_key for r in table_lines.select("object_key").distinct().collect()
    )
    assert file_lines.count() == table_lines.count()

    def ledger(lines):
        return sorted(map(tuple, C.ledger_from_updates(C.ledger_updates(lines)).select(*C.LEDGER_COLUMNS).collect()))

    assert ledger(file_lines) == ledger(table_lines)
    currency = lambda lines: sorted(map(tuple, C.cost_currency(lines).collect()))
    assert currency(file_lines) == currency(table_lines)


def test_columns_are_matched_by_name_and_blanks_stay_blank(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "r-20260301T000000Z.csv").write_text(
        "lineItem/UnblendedCost,resourceTags/user:Name,lineItem/CurrencyCode\n"
        '"1,234.50",web,USD\n'
        '2,"say ""hi""",\n'
    )
    with gzip.open(tmp_path / "a" / "r+b-20260302T000000Z.csv.gz", "wt") as f:
        f.write("resourceTags/user:Name,pricing/currency,lineItem/UnblendedCost\napi,EUR,3\n")
    got = {
        (r.object_key, r.tag_name): (r.unblended_cost, r.currency_code, r.pricing_currency)
        for r in read_report_files(spark, str(tmp_path)).collect()
    }
    assert got == {
        ("a/r-20260301T000000Z.csv", "web"): ("1,234.50", "USD", None),
        ("a/r-20260301T000000Z.csv", 'say "hi"'): ("2", "", None),
        ("a/r+b-20260302T000000Z.csv.gz", "api"): ("3", None, "EUR"),
    }


def test_ledger_job_runs_on_report_files(spark, data_root, tmp_path):
    from opsflow.plans.cost_ledger import read_ledger, run_ledger_job, run_ledger_job_on_files

    tables = os.path.join(data_root, "sf0.001")
    reports = tmp_path / "reports"
    lines = write_reports(spark, tables, str(reports))
    run_ledger_job_on_files(spark, str(reports), str(tmp_path / "from-files"), "2026-05-01", 30)
    run_ledger_job(spark, lines, str(tmp_path / "from-table"), "2026-05-01", 30)
    cols = C.LEDGER_COLUMNS
    got = sorted(map(tuple, read_ledger(spark, str(tmp_path / "from-files")).select(*cols).collect()))
    assert got == sorted(map(tuple, read_ledger(spark, str(tmp_path / "from-table")).select(*cols).collect()))


def test_broken_files_are_left_out_and_the_rest_is_read(spark, tmp_path):
    from opsflow.plans.cost_ledger import read_ledger, run_ledger_job_on_files

    header = "lineItem/UnblendedCost,resourceTags/user:Name,lineItem/UsageType\r\n"
    reports, state = tmp_path / "reports", str(tmp_path / "state")
    reports.mkdir()
    (reports / "good-20260301T000000Z.csv").write_text(header + '3,"we""b,\r\n1",x\r\n\r\n4,short\r\n', newline="")
    whole = gzip.compress((header + "".join(f"{i},cut,{i * i}\n" for i in range(1, 500))).encode())
    (reports / "cut-20260302T000000Z.csv.GZ").write_bytes(whole[: len(whole) // 2])
    (reports / "fake-20260303T000000Z.csv.gz").write_text(header + "5,fake,x\n")
    (reports / "empty-20260304T000000Z.csv").write_bytes(b"")
    rows = {(r["object_key"][:4], r["line_no"]): r for r in read_report_files(spark, str(reports)).collect()}
    assert set(rows) == {("good", 1), ("good", 2), ("cut-", None), ("fake", None)}
    assert rows["good", 1]["tag_name"] == 'we"b,\n1' and rows["good", 2]["usage_type"] is None
    assert rows["cut-", None]["problem"].startswith("unreadable_file")
    run_ledger_job_on_files(spark, str(reports), state, "2026-03-04")
    assert sorted(r["cost"] for r in read_ledger(spark, state).collect()) == [3, 4]
    assert spark.read.parquet(f"{state}/unreadable").count() == 2


def test_intake_rejects_bad_files_and_loads_the_others(spark, tmp_path):
    at = dt.datetime(2026, 4, 20)
    header = b"resourceTags/user:Name,lineItem/UnblendedCost,lineItem/CurrencyCode\n"
    good = header + b"web,1.5,\nweb,0,EUR\ndb\n"
    files = {
        "20260420T000000Z/good.csv": good,
        "20260420T000000Z/cut.csv.gz": gzip.compress(good * 1000)[:-20],
        "20260420T000000Z/empty.csv": b"",
        "20260431T000000Z/good.csv": good,
        "undated.csv": good,
    }
    df = spark.createDataFrame([(k, at, bytearray(v)) for k, v in files.items()], "object_key string, delivered_at timestamp, body binary")
    out = str(tmp_path)
    day = at.date()
    assert {r[0]: tuple(r)[1:] for r in run_report_intake(spark, df, out, "2026-05-01").collect()} == {
        "20260420T000000Z/good.csv": ("loaded", None, day, 3, 1, decimal.Decimal("1.5"), "EUR"),
        "20260420T000000Z/cut.csv.gz": ("rejected", "unreadable", day, None, None, None, None),
        "20260420T000000Z/empty.csv": ("loaded", None, day, 0, 0, 0, None),
        "20260431T000000Z/good.csv": ("rejected", "invalid_date", None, None, None, None, None),
        "undated.csv": ("rejected", "no_date_segment", None, None, None, None, None),
    }
    assert [(r.tag, r.cost) for r in read_ledger(spark, f"{out}/ledger").collect()] == [("web", decimal.Decimal("1.5"))]
    assert spark.read.parquet(f"{out}/rejects").count() == 3
