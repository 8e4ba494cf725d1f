"""Deployment reports: captured pipeline states, fetched pages and the post-deploy report.

``deploy_states`` rows are (pipeline_name, pipeline_version, captured_at, created, updated,
stage_states) where stage_states is an ordered list of stages, each with an ordered list of actions.
Positions in those lists are 1-based and carry the order through every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NA = "N/A"
PAGE_MARKER = "<html>"
PREVIEW_CHARS = 1000


def distinct_captures(states: DataFrame) -> DataFrame:
    """One row per (pipeline_name, captured_at): copies count once, and two captures of a pipeline
    at the same time keep the higher version. A partial aggregate, so no capture time is hot."""
    best = states.groupBy("pipeline_name", "captured_at").agg(
        F.max_by(F.struct(*states.columns), "pipeline_version").alias("_c")
    )
    return best.select("_c.*")


def deploy_actions(states: DataFrame) -> DataFrame:
    """One row per action in stage and action order; a stage without actions gives one row with a
    null action position. Missing names and statuses read 'N/A'."""
    stages = distinct_captures(states).select(
        "pipeline_name", "captured_at", F.posexplode("stage_states").alias("_sp", "s")
    )
    actions = stages.select(
        "pipeline_name", "captured_at", "_sp", "s", F.posexplode_outer("s.action_states").alias("_ap", "a")
    )
    return actions.select(
        "pipeline_name",
        "captured_at",
        (F.col("_sp") + 1).cast("int").alias("stage_pos"),
        F.coalesce(F.col("s.stage_name"), F.lit(NA)).alias("stage_name"),
        F.coalesce(F.col("s.latest_execution.status"), F.lit(NA)).alias("stage_status"),
        (F.col("_ap") + 1).cast("int").alias("action_pos"),
        F.coalesce(F.col("a.action_name"), F.lit(NA)).alias("action_name"),
        F.coalesce(F.col("a.latest_execution.status"), F.lit(NA)).alias("action_status"),
        F.coalesce(F.col("a.latest_execution.summary"), F.lit(NA)).alias("summary"),
        F.coalesce(F.col("a.latest_execution.external_execution_url"), F.lit(NA)).alias("url"),
        F.col("a.latest_execution.last_status_change").alias("changed_at"),
    )


def deploy_status(states: DataFrame) -> DataFrame:
    """Status of the last stage (in list order) that has one, else 'N/A', and the run duration in
    whole minutes and seconds (minutes do not roll into hours)."""
    ran = F.filter("stage_states", lambda s: s["latest_execution"]["status"].isNotNull())
    status = F.coalesce(F.try_element_at(ran, F.lit(-1))["latest_execution"]["status"], F.lit(NA))
    both = F.col("created").isNotNull() & F.col("updated").isNotNull()
    secs = F.expr("(unix_micros(updated) - unix_micros(created)) div 1000000")
    return distinct_captures(states).select(
        "pipeline_name",
        "captured_at",
        status.alias("status"),
        F.when(both, F.expr("(unix_micros(updated) - unix_micros(created)) div 1000000 div 60")).cast("long").alias("minutes"),
        F.when(both, secs % 60).cast("long").alias("seconds"),
    )


def page_check(pages: DataFrame, marker: str = PAGE_MARKER, preview_chars: int = PREVIEW_CHARS) -> DataFrame:
    """Pages whose lower-cased html contains the literal marker, with a preview of the first
    ``preview_chars`` characters ('...' appended only when cut). A page stored twice counts once."""
    html = F.col("html")
    ok = F.coalesce(F.lower(html).contains(marker), F.lit(False))
    preview = F.when(
        F.length(html) > preview_chars, F.concat(F.substring(html, 1, preview_chars), F.lit("..."))
    ).otherwise(html)
    return pages.select("domain", "fetched_at", ok.alias("ok"), preview.alias("preview")).distinct()


def latest_captures(states: DataFrame) -> DataFrame:
    """The capture of each pipeline with the greatest captured_at (ties to the higher version)."""
    best = states.groupBy("pipeline_name").agg(
        F.max(F.struct("captured_at", "pipeline_version")).alias("_b")
    )
    return distinct_captures(states).join(
        best.select("pipeline_name", F.col("_b.captured_at").alias("captured_at"), F.col("_b.pipeline_version").alias("pipeline_version")),
        ["pipeline_name", "captured_at", "pipeline_version"],
        "left_semi",
    )


def latest_page(pages: DataFrame) -> DataFrame:
    """The latest fetched page per domain, matching domains case-insensitively."""
    checked = page_check(pages).withColumn("domain_key", F.lower("domain"))
    best = checked.groupBy("domain_key").agg(F.max_by(F.struct("ok", "preview", "fetched_at"), "fetched_at").alias("p"))
    return best.select("domain_key", F.col("p.ok").alias("page_ok"), F.col("p.preview").alias("preview"), F.col("p.fetched_at").alias("page_fetched_at"))


def deploy_summary(states: DataFrame, domains: DataFrame, pages: DataFrame) -> DataFrame:
    """Per pipeline: its latest capture's status and duration, domain, latest page check and the
    number of actions."""
    cap = latest_captures(states)
    status = deploy_status(cap)
    counts = deploy_actions(cap).groupBy("pipeline_name", "captured_at").agg(
        F.count("action_pos").cast("long").alias("action_count")
    )
    d = domains.dropDuplicates(["pipeline_name"])
    joined = (
        status.join(counts, ["pipeline_name", "captured_at"], "left")
        .join(d, "pipeline_name", "left")
        .withColumn("domain_key", F.lower("domain"))
        .join(latest_page(pages), "domain_key", "left")
    )
    return joined.select(
        "pipeline_name", "captured_at", "status", "minutes", "seconds", "domain",
        F.when(F.col("domain").isNotNull(), F.col("page_ok")).alias("page_ok"),
        "preview",
        F.coalesce(F.col("action_count"), F.lit(0)).cast("long").alias("action_count"),
    )


def deploy_report(
    states: DataFrame, domains: DataFrame, pages: DataFrame, summary: DataFrame | None = None
) -> DataFrame:
    """One ordered text report per pipeline: (pipeline_name, file_name, subject, body).

    ``summary`` is :func:`deploy_summary` of the same inputs when it is already at hand."""
    if summary is None:
        summary = deploy_summary(states, domains, pages)
    cap = latest_captures(states)
    lines = deploy_actions(cap).select(
        "pipeline_name",
        F.struct(
            "stage_pos",
            F.coalesce(F.col("action_pos"), F.lit(0)).alias("action_pos"),
            F.format_string(
                "Stage %s [%s] / Action %s [%s]: %s (%s)",
                "stage_name", "stage_status", "action_name", "action_status", "summary", "url",
            ).alias("text"),
        ).alias("line"),
    )
    # A pipeline's report holds one line per action of one capture: bounded by the pipeline's size.
    body_lines = lines.groupBy("pipeline_name").agg(F.sort_array(F.collect_list("line")).alias("ls"))
    duration = F.when(
        F.col("minutes").isNotNull(), F.format_string("Duration: %d min %d s", "minutes", "seconds")
    ).otherwise(F.lit("Duration: N/A"))
    page = F.when(F.col("page_ok").isNull(), F.lit("Page check: N/A")).when(
        F.col("page_ok"), F.lit("Page check: OK")
    ).otherwise(F.lit("Page check: FAILED"))
    body = F.concat_ws(
        "\n",
        F.format_string("Pipeline: %s", "pipeline_name"),
        F.format_string("Status: %s", "status"),
        duration,
        F.concat(F.lit("Domain: "), F.coalesce(F.col("domain"), F.lit(NA))),
        page,
        F.lit("Actions:"),
        F.array_join(F.transform(F.coalesce(F.col("ls"), F.array()), lambda x: x["text"]), "\n"),
    )
    return summary.join(body_lines, "pipeline_name", "left").select(
        "pipeline_name",
        F.concat(F.col("pipeline_name"), F.lit("-report.txt")).alias("file_name"),
        F.format_string("Pipeline %s: %s", "pipeline_name", "status").alias("subject"),
        body.alias("body"),
    )

