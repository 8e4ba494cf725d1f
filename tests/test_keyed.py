"""Key-value log: the Spark answers equal a one-request-at-a-time replay of the log."""

import json

from opsflow.plans import keyed as P


def replay(rows, app=""):
    table, answers = {}, {}
    for r in sorted(rows, key=lambda r: r["seq"]):
        m = r["http_method"]
        status, data = 400, None
        if m in ("POST", "PUT"):
            try:
                body = json.loads(r["body"]) if r["body"] is not None else None
                value = body.get("Value") if isinstance(body, dict) else None
            except ValueError:
                value = None
            if isinstance(value, list) and len(value) == 2 and value[0] is not None:
                key = value[0] if isinstance(value[0], str) else json.dumps(value[0])
                val = value[1] if isinstance(value[1], str) else json.dumps(value[1])
                status = 200
                if key != "" and value[1] is not None:
                    data = f"{val}:{m}"
                    table[key] = data
        elif m == "GET":
            params = r["query_params"] or []
            ids = [p["value"] for p in params if p["name"] == "ID"]
            if params and ids:
                if ids[0] in table:
                    status, data = 200, table[ids[0]] + app
                else:
                    status = 404
        answers[r["seq"]] = (status, data)
    return table, answers


def test_api_job_and_upsert_match_a_sequential_replay(spark, sf01):
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{sf01}/kv_requests.parquet").collect()]
    table, answers = replay(rows)
    got = {r.seq: (r.status, r.data) for r in P.kv_api_job(spark, sf01).collect()}
    assert got == answers
    assert {r.id: r.data for r in P.kv_upsert(spark, sf01).collect()} == table


def test_lookup_adds_the_application_suffix(spark, sf01):
    rows = [r.asDict(recursive=True) for r in spark.read.parquet(f"{sf01}/kv_requests.parquet").collect()]
    _, answers = replay(rows, ", from App Name:hub Stage:prod Version:1")
    gets = {r["seq"] for r in rows if r["http_method"] == "GET"}
    got = {r.seq: (r.status, r.data) for r in P.kv_lookup(spark, sf01).collect()}
    assert got == {s: answers[s] for s in gets}


def test_patch_keeps_the_latest_non_null_attribute(spark):
    from opsflow.operators.keyed import kv_patch

    rows = [
        (1, "PATCH", '{"ID": "a", "IP": "1.1.1.1", "PingStatus": "OK"}'),
        (2, "PATCH", '{"ID": "a", "PingStatus": null}'),
        (3, "PATCH", '{"ID": "a", "IP": "2.2.2.2"}'),
        (4, "PATCH", '{"ID": "", "IP": "9.9.9.9"}'),
        (5, "PATCH", '{"ID": 7, "IP": "9.9.9.9"}'),
        (6, "PATCH", "not json"),
        (7, "patch", '{"ID": "b", "IP": "3.3.3.3"}'),
    ]
    df = spark.createDataFrame(rows, "seq long, http_method string, body string")
    assert [tuple(r) for r in kv_patch(df).collect()] == [("a", "2.2.2.2", "OK")]
