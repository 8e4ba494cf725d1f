"""Load-test summaries, reports and percentiles."""

import math

from opsflow.operators import logs as L
from opsflow.plans import logs as P


def test_summary_lines_parse_by_type(spark):
    lines = [
        ("r", 1, "2026-04-02 02:23:17,635 INFO o.a.j.r.Summariser: summary +   1091 in 00:00:30 = 36.4/s Avg: 56 Min: 3 Max: 8303 Err: 23 (2.11%) Active: 29 Started: 46 Finished: 17"),
        ("r", 2, "2026-04-02 02:23:18,000 INFO o.a.j.r.Summariser: summary = 43009 in 01:12:30 = 57.3/s Avg: 879 Min: 2 Max: 8820 Err: 875 (2.03%)"),
        ("r", 3, "2026-04-02 02:23:19,000 INFO o.a.j.r.Summariser: summary + 10 in 00:00:30 = 1.0/s Avg: 1 Min: 1 Max: 1 Err: 0 (0.00%)"),
        ("r", 4, "2026-04-02 03:09:40,635 INFO o.a.j.r.Summariser: summary = 12 in 00:00:0x = ?/s Avg: Min:"),
        ("r", 5, "2026-04-02 03:09:41,000 WARN something else"),
    ]
    df = spark.createDataFrame(lines, "run_id string, line_no long, line string")
    got = {r.line_no: r for r in L.loadtest_summaries(df).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert (got[1].type, got[1].samples, got[1].seconds, got[1].throughput, got[1].active, got[1].finished) == ("incremental", 1091, 30, 36.4, 29, 17)
    assert (got[2].type, got[2].seconds, got[2].active, got[2].started, got[2].logged_at) == ("final", 4350, 0, None, "2026-04-02 02:23:18,000")
    assert (got[3].type, got[3].samples) == ("incremental", None)
    assert (got[4].type, got[4].samples, got[4].active) == ("final", None, None)
    latest = L.loadtest_latest(df).first()
    assert (latest.status, latest.line_no, latest.samples) == ("ok", 4, None)


def test_waiting_runs_report_their_line_count(spark):
    df = spark.createDataFrame([("w", 1, "starting"), ("w", 2, "still starting")], "run_id string, line_no long, line string")
    r = L.loadtest_latest(df).first()
    assert (r.status, r.line_count, r.line_no) == ("waiting", 2, None)


def test_percentiles_are_within_one_percent_of_the_exact_rank(spark, data_root):
    d = f"{data_root}/sf0.1"
    samples = spark.read.parquet(f"{d}/test_samples.parquet").select("run_id", "label", "elapsed_ms").collect()
    groups = {}
    for s in samples:
        if s.elapsed_ms is not None:
            groups.setdefault((s.run_id, s.label), []).append(s.elapsed_ms)
    for r in P.loadtest_percentiles(spark, d).collect():
        values = sorted(groups.get((r.run_id, r.label), []))
        assert r.samples == len(values)
        for q, got in ((0.90, r.p90_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            n = len(values)
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - exact) <= max(1, 0.01 * n) for k in ranks), (r, q)
