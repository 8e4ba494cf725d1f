"""CSV files cut into byte ranges anywhere give the records that a reader of the whole file gives."""

import csv
import io
import random

import pytest

from opsflow.sources.split_csv import ends_inside, read_split_csv


def _made_up_file(rng, rows):
    fields = ["", "a", "12.5", "x,y", 'say ""hi""', "two\nlines", "one\r\n\n\nfour", 'odd " quote', "é" * 9, '"', "end\n"]
    out = ["id,name,unused,cost"]
    for i in range(rows):
        quoted = lambda f: '"' + f.replace('"', '""') + '"' if any(c in f for c in ',"\n\r') or rng.random() < 0.2 else f
        record = [str(i), *(quoted(rng.choice(fields)) for _ in range(rng.choice([1, 3, 3, 4])))]
        out.append(",".join(record))
        if rng.random() < 0.1:
            out.append("")
    return rng.choice(["\n", "\r\n"]).join(out)


@pytest.mark.parametrize("split_bytes", [40, 700, 1 << 20])
def test_split_files_equal_whole_files(spark, tmp_path, split_bytes):
    rng, want = random.Random(split_bytes), set()
    for n, rows in enumerate([0, 1, 30, 300]):
        text = _made_up_file(rng, rows)
        (tmp_path / f"report {n}+.csv").write_bytes(text.encode())
        records = [r for r in csv.reader(io.StringIO(text.replace("\r\n", "\n"), newline="\n")) if r]
        want |= {(n, i, r[0], r[3] if len(r) > 3 else None, None) for i, r in enumerate(records[1:], 1)}
    (tmp_path / "empty.CSV").write_bytes(b"")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in before:
        spark.conf.set(k, str(split_bytes))
    try:
        got = read_split_csv(spark, str(tmp_path), {"id": "id", "cost": "cost", "lacking": "no such header"})
        found = [(int(r["path"].split("report%20")[1][0]), r["line_no"], r["id"], r["cost"], r["lacking"]) for r in got.collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(found) == len(want) and set(found) == want


def test_a_quote_opens_a_field_only_at_its_start():
    cases = {b'a,"b': True, b'a,b"': False, b'a,b",c': False, b'"a""': True, b'"a""",b': False, b'"a"x,"': True, b'"': True, b'""': False}
    assert {line: ends_inside(line, False) for line in cases} == cases
    cases = {b"a,b": True, b'a"': False, b'a""': True, b'a",b': False, b'a","b': True, b'a"",b': True, b'"""': False, b'"': False}
    assert {line: ends_inside(line, True) for line in cases} == cases
