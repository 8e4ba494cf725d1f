"""The text report of each pipeline, from hand-made captures."""

import datetime as dt

from opsflow.operators import pipelines as P
from opsflow.plans import deploy

AT = dt.datetime(2026, 3, 1, 12)
CAPTURE = (
    "pipeline_name string, pipeline_version int, captured_at timestamp, created timestamp, updated timestamp, stage_states array<struct<stage_name string, "
    "latest_execution struct<status string>, action_states array<struct<action_name string, latest_execution struct<status string, summary string, "
    "last_status_change timestamp, external_execution_url string>>>>>"
)


def _inputs(spark):
    """Two pipelines; the older capture of the first one must not count, and its newest one is listed twice."""
    source = ("Source", ("Succeeded",), [("Checkout", ("Succeeded", "commit é1", AT, "http://x")), (None, None)])
    newest = ("shop", 2, AT, AT, AT + dt.timedelta(minutes=75, seconds=9), [source, ("Build", ("Failed",), []), ("Deploy", None, None)])
    older = ("shop", 1, AT - dt.timedelta(days=1), None, None, [("Old", ("Succeeded",), [])])
    states = spark.createDataFrame([newest, newest, older, ("idle", 1, AT, AT, None, [])], CAPTURE)
    domains = spark.createDataFrame([("shop", "Shop.example.com")], "pipeline_name string, domain string")
    page = "domain string, fetched_at timestamp, http_status int, html string"
    pages = spark.createDataFrame([("shop.example.com", AT, 200, "<HTML>ok"), ("shop.example.com", AT - dt.timedelta(hours=1), 500, "error")], page)
    return states, domains, pages


SHOP = """Pipeline: shop
Status: Failed
Duration: 75 min 9 s
Domain: Shop.example.com
Page check: OK
Actions:
Stage Source [Succeeded] / Action Checkout [Succeeded]: commit é1 (http://x)
Stage Source [Succeeded] / Action N/A [N/A]: N/A (N/A)
Stage Build [Failed] / Action N/A [N/A]: N/A (N/A)
Stage Deploy [N/A] / Action N/A [N/A]: N/A (N/A)"""
IDLE = "Pipeline: idle\nStatus: N/A\nDuration: N/A\nDomain: N/A\nPage check: N/A\nActions:\n"


def test_reports_list_the_newest_capture_in_order(spark):
    got = {r["pipeline_name"]: r for r in P.deploy_report(*_inputs(spark)).collect()}
    assert {name: r["body"] for name, r in got.items()} == {"shop": SHOP, "idle": IDLE}
    assert (got["shop"]["file_name"], got["shop"]["subject"]) == ("shop-report.txt", "Pipeline shop: Failed")


def test_the_job_writes_a_text_file_for_each_pipeline(spark, tmp_path):
    paths = deploy.run_deploy_report_job(*_inputs(spark), str(tmp_path / "out"))
    files = spark.read.text(paths["reports"], wholetext=True).collect()
    assert {r["pipeline"]: r["value"] for r in files} == {"shop": SHOP + "\n", "idle": IDLE + "\n"}
    assert {r["pipeline_name"]: r["action_count"] for r in spark.read.parquet(paths["summary"]).collect()} == {"shop": 2, "idle": 0}
