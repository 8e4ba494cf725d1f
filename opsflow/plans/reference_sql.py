"""Reference SQL (DuckDB dialect, tables as views under their names) for the queries whose result
plain SQL can state. Each query's SQL lives in ``sql/<query>.sql`` beside this module."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("opsflow.plans") / "sql"
    out = {}
    if folder.is_dir():
        for f in sorted(folder.iterdir()):
            if f.name.endswith(".sql"):
                out[f.name[: -len(".sql")]] = f.read_text(encoding="utf-8")
    return out
