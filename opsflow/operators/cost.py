"""Cost ledger: billing report lines -> exact daily cost per tag, product and usage type.

Input lines have the shape of one CSV row of a cost-and-usage report file: ``object_key`` (the file),
``line_no``, ``tag_name``, ``product_code``, ``usage_type``, ``unblended_cost``, ``currency_code``,
``pricing_currency`` (all text) and ``delivered_at`` (arrival of the file).

The ledger is a flat table (tag, report_date, product, usage_type, cost) where every (tag, date) group
comes whole from one file: the last delivered file holding that tag on that date. Ledger rows carry
their source file's ``delivered_at`` and ``object_key`` so that later files can be compared with them.

Scale notes: every aggregation is a partial (map-side) aggregate, so a hot tag or a huge file never
lands in one task; joins are on (tag, date) or file keys of already aggregated tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.columns import MONEY, blank_to, decimal_or_null, evaluate_once, json_value, trim_text

# A report key carries its date as 8 digits, 'T', 6 digits, 'Z'; only the first such segment counts.
DATE_SEGMENT = r"([0-9]{8})T[0-9]{6}Z"

# Dimension defaults when the report value is null or empty.
UNTAGGED = "Untagged"
UNKNOWN_PRODUCT = "UnknownProduct"
UNKNOWN_USAGE_TYPE = "UnknownUsageType"

DEFAULT_RETENTION_DAYS = 30
CURRENCY_PROBE_ROWS = 10

LEDGER_KEY = ["tag", "report_date"]
LEDGER_COLUMNS = ["tag", "report_date", "product", "usage_type", "cost"]


def distinct_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of every line, a line repeated verbatim counted once.

    (object_key, line_no) identifies a line and its copies are equal in every column, so a plain
    ``distinct`` over the columns a step needs drops them: a hash aggregate that combines copies
    map-side, where keeping the first row per key would sort every line."""
    return lines.select("object_key", "line_no", *[c for c in columns if c not in ("object_key", "line_no")]).distinct()


def report_date_of(key: Column | str) -> tuple[Column, Column]:
    """(report_date, reject_reason) of an object key. The six time digits are never checked."""
    return _date_of_segment(_date_segment(key))


def _date_segment(key: Column | str) -> Column:
    return F.regexp_extract(F.col(key) if isinstance(key, str) else key, DATE_SEGMENT, 1)


def _date_of_segment(seg: Column) -> tuple[Column, Column]:
    date = F.when(seg != "", F.try_to_date(seg, "yyyyMMdd"))
    reason = F.when(seg == "", F.lit("no_date_segment")).when(date.isNull(), F.lit("invalid_date"))
    return date, reason


def cost_report_date(lines: DataFrame) -> DataFrame:
    """One row per file: its report date, or a reject reason when the key has no valid date segment."""
    date, reason = report_date_of("object_key")
    return lines.select("object_key").distinct().select(
        "object_key", date.alias("report_date"), reason.alias("reject_reason")
    )


def file_catalog(lines: DataFrame) -> DataFrame:
    """One row per file: delivery time, report date and reject reason."""
    date, reason = report_date_of("object_key")
    return (
        lines.groupBy("object_key")
        .agg(F.max("delivered_at").alias("delivered_at"))
        .select("object_key", "delivered_at", date.alias("report_date"), reason.alias("reject_reason"))
    )


_RAW_DIMENSIONS = ["tag_name", "product_code", "usage_type"]


def _dimensions() -> list[Column]:
    return [
        blank_to("tag_name", UNTAGGED).alias("tag"),
        blank_to("product_code", UNKNOWN_PRODUCT).alias("product"),
        blank_to("usage_type", UNKNOWN_USAGE_TYPE).alias("usage_type"),
    ]


def cost_clean(lines: DataFrame) -> DataFrame:
    """Lines with defaults for missing dimensions and a non-zero exact cost.

    Null, empty, unparsable (separators, letters, NaN) and zero costs drop the line; negatives stay.
    Dimensions are kept verbatim: no trimming, case and Unicode kept.
    """
    return (
        distinct_lines(lines, _RAW_DIMENSIONS + ["unblended_cost"])
        .select("object_key", "line_no", *_dimensions(), decimal_or_null("unblended_cost").alias("cost"))
        .where(F.col("cost").isNotNull() & (F.col("cost") != 0))
    )


def dated_clean(lines: DataFrame) -> DataFrame:
    """Clean lines of dated files, each carrying its file's date and delivery time."""
    date, _ = report_date_of("object_key")
    return (
        distinct_lines(lines, _RAW_DIMENSIONS + ["unblended_cost", "delivered_at"])
        .select(
            "object_key",
            "line_no",
            "delivered_at",
            date.alias("report_date"),
            *_dimensions(),
            decimal_or_null("unblended_cost").alias("cost"),
        )
        .where(F.col("report_date").isNotNull() & F.col("cost").isNotNull() & (F.col("cost") != 0))
    )


def cost_by_usage(lines: DataFrame) -> DataFrame:
    """Exact cost per file, date, tag, product and usage type; a group that nets to zero stays."""
    return (
        dated_clean(lines)
        .groupBy("object_key", "report_date", "tag", "product", "usage_type")
        .agg(F.sum("cost").cast(MONEY).alias("cost"), F.max("delivered_at").alias("delivered_at"))
    )


def cost_rollup(lines: DataFrame) -> DataFrame:
    """Breakdown rows (level 'usage') and tag totals (level 'tag') per file and date, in one pass.

    A two-set grouping: the aggregation expands each line to both levels before the partial aggregate.
    """
    keys = ["object_key", "report_date", "tag", "product", "usage_type"]
    agg = dated_clean(lines).groupingSets(
        [keys, keys[:3]], *keys
    ).agg(F.sum("cost").cast(MONEY).alias("cost"), F.grouping_id().alias("_gid"))
    return agg.select(
        *keys,
        F.when(F.col("_gid") == 0, F.lit("usage")).otherwise(F.lit("tag")).alias("level"),
        "cost",
    )


def cost_currency(lines: DataFrame, probe_rows: int = CURRENCY_PROBE_ROWS) -> DataFrame:
    """Currency of each file: the first non-empty value among its ``probe_rows`` lowest line numbers.

    ``currency_code`` is read when the file has that column (some line holds a non-null value), else
    ``pricing_currency``; an empty ``currency_code`` never falls back. All lines count towards the probe.
    The probe is a ranked top-k per file, which Spark limits per partition before the shuffle.
    """
    has_code = lines.groupBy("object_key").agg(
        F.max(F.col("currency_code").isNotNull()).alias("has_code")
    )
    rank = F.dense_rank().over(Window.partitionBy("object_key").orderBy("line_no"))
    first = lines.select("object_key", "line_no", "currency_code", "pricing_currency").withColumn("_rank", rank)
    probe = first.where(F.col("_rank") <= probe_rows)

    def first_filled(c: str) -> Column:
        filled = F.col(c).isNotNull() & (F.col(c) != "")
        return F.min_by(F.when(filled, F.col(c)), F.when(filled, F.col("line_no")))

    picks = probe.groupBy("object_key").agg(
        first_filled("currency_code").alias("code"), first_filled("pricing_currency").alias("pricing")
    )
    return picks.join(has_code, "object_key").select(
        "object_key", F.when(F.col("has_code"), F.col("code")).otherwise(F.col("pricing")).alias("currency")
    )


def cost_scan_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: every line the ledger ignores, with the reason, and the raw cost text."""
    _, reason = _date_of_segment(F.col("_segment"))
    raw = F.col("unblended_cost")
    keyed = evaluate_once(lines.select("object_key", "line_no", "unblended_cost"), _segment=_date_segment("object_key"))
    parsed = evaluate_once(keyed, _undated=reason, _value=decimal_or_null(raw))
    line_reason = (
        F.when(F.col("_undated").isNotNull(), F.col("_undated"))
        .when(raw.isNull() | (raw == ""), F.lit("empty_cost"))
        .when(F.col("_value").isNull(), F.lit("unparsable_cost"))
        .when(F.col("_value") == 0, F.lit("zero_cost"))
    )
    rejected = parsed.withColumn("reason", line_reason).where(F.col("reason").isNotNull())
    return distinct_lines(rejected, ["reason", "unblended_cost"]).withColumnRenamed("unblended_cost", "raw_cost")


def cost_currency_conflicts(lines: DataFrame) -> DataFrame:
    """Dated files whose currency is not that of the earliest delivered dated file with a currency, which the ledger
    keeps for good, and the cost each brought in, in its own currency."""
    files = file_catalog(lines).where("report_date is not null").join(cost_currency(lines).where("currency is not null"), "object_key")
    first = files.agg(F.min_by("currency", F.struct("delivered_at", "object_key")))
    conflicts = files.withColumn("ledger_currency", first.scalar()).where("currency <> ledger_currency")
    costs = cost_clean(lines).groupBy("object_key").agg(F.sum("cost").cast(MONEY).alias("cost"))
    return conflicts.join(costs, "object_key", "left").select(
        "object_key", "report_date", "currency", "ledger_currency", F.coalesce("cost", F.lit(0).cast(MONEY)).alias("cost")
    )


def cost_restatements(lines: DataFrame) -> DataFrame:
    """Every time a later file replaced a tag's cost for a date: both files, both totals and the change."""
    totals = dated_clean(lines).groupBy("tag", "report_date", "object_key").agg(
        F.sum("cost").cast(MONEY).alias("new_total"), F.max("delivered_at").alias("delivered_at")
    )
    # One row per file of a date: a short window, however many lines a tag has.
    before = Window.partitionBy("tag", "report_date").orderBy("delivered_at", "object_key")
    pairs = totals.withColumn("replaced_key", F.lag("object_key").over(before)).withColumn("old_total", F.lag("new_total").over(before))
    # One digit less before the point leaves room for the difference's 18 digits after it.
    narrow = lambda c: F.col(c).cast("decimal(37,18)")
    return pairs.where("replaced_key is not null").select(
        "tag", "report_date", "object_key", "replaced_key", "old_total", "new_total",
        (narrow("new_total") - narrow("old_total")).cast(MONEY).alias("change"),
    )


# ---------------------------------------------------------------- ledger


def ledger_updates(lines: DataFrame) -> DataFrame:
    """The breakdown each file offers to the ledger, with its provenance."""
    return cost_by_usage(lines).select(*LEDGER_COLUMNS, "delivered_at", "object_key")


def _order() -> Column:
    return F.struct("delivered_at", "object_key")


def ledger_from_updates(updates: DataFrame) -> DataFrame:
    """Apply files in delivery order to an empty ledger: each (tag, date) keeps its last file's rows."""
    win = updates.groupBy(*LEDGER_KEY).agg(F.max(_order()).alias("_win"))
    return updates.join(win, LEDGER_KEY).where(_order() == F.col("_win")).drop("_win")


def ledger_upsert(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each whole (tag, date) group of ``ledger`` by the newest update file's rows.

    Pairs an update file lacks keep their rows; old products under a replaced pair vanish.
    Applying the same updates twice gives the same ledger.
    """
    fresh = ledger_from_updates(updates)
    touched = fresh.select(*LEDGER_KEY).distinct()
    kept = ledger.join(touched, LEDGER_KEY, "left_anti")
    return kept.unionByName(fresh.select(*ledger.columns))


def delivery_updates(lines: DataFrame) -> DataFrame:
    """:func:`ledger_updates` for files that may be delivered again under their key: each delivery counts by itself."""
    keys = ["object_key", "delivered_at", *LEDGER_COLUMNS[:-1]]
    return dated_clean(lines).groupBy(*keys).agg(F.sum("cost").cast(MONEY).alias("cost"))


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The latest delivery that has costs for each (tag, date): the only one whose costs can reach the ledger.

    It is known before any cost is added up, and copies of a line don't matter to it."""
    date, _ = report_date_of("object_key")
    counts = F.coalesce(decimal_or_null("unblended_cost") != 0, F.lit(False))
    # Dates are read once per tag of a delivery, not once per line.
    tags = lines.where(counts).select("object_key", "delivered_at", blank_to("tag_name", UNTAGGED).alias("tag")).distinct()
    dated = evaluate_once(tags, report_date=date).where("report_date is not null")
    return dated.groupBy(*LEDGER_KEY).agg(F.max(_order()).alias("_latest")).select(*LEDGER_KEY, "_latest.*")


def lines_of_latest(lines: DataFrame, latest: DataFrame) -> DataFrame:
    """The lines behind :func:`latest_deliveries`: those of each delivery's tags that no later one replaces."""
    latest = latest.select(F.col("tag").alias("_tag"), F.col("delivered_at").alias("_at"), F.col("object_key").alias("_key"))
    same = (F.col("object_key") == F.col("_key")) & F.col("delivered_at").eqNullSafe(F.col("_at"))
    return lines.join(latest, same & (blank_to("tag_name", UNTAGGED) == F.col("_tag")), "left_semi")


def ledger_merge(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Order-insensitive upsert: each (tag, date) keeps the rows of the latest delivery among the ledger's own source
    and the updates, so late or replayed files land where they belong. Of one delivery, the updates count."""
    both = ledger.withColumn("_new", F.lit(False)).unionByName(updates.select(*ledger.columns, F.lit(True).alias("_new")))
    order = F.struct("delivered_at", "object_key", "_new")
    latest = both.groupBy(*LEDGER_KEY).agg(F.max(order).alias("_latest"))
    return both.join(latest, LEDGER_KEY).where(order == F.col("_latest")).drop("_new", "_latest")


def retention_days(days: object) -> int:
    """A non-positive or non-whole retention means the default of 30 days."""
    try:
        n = int(str(days).strip())
    except (TypeError, ValueError):
        return DEFAULT_RETENTION_DAYS
    return n if n > 0 and str(days).strip().lstrip("+").isdigit() else DEFAULT_RETENTION_DAYS


def retention_cutoff(as_of: dt.date | str, days: object = DEFAULT_RETENTION_DAYS) -> dt.date:
    as_of = dt.date.fromisoformat(str(as_of)[:10]) if not isinstance(as_of, dt.date) else as_of
    return as_of - dt.timedelta(days=retention_days(days))


def ledger_retain(ledger: DataFrame, as_of: dt.date | str, days: object = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Drop dates before ``as_of - days``; the cutoff day, future dates and unreadable dates stay."""
    cutoff = retention_cutoff(as_of, days)
    return ledger.where(F.col("report_date").isNull() | (F.col("report_date") >= F.lit(cutoff)))


def ledger_run_summary(
    files: DataFrame, currencies: DataFrame, upserted: DataFrame, as_of: dt.date | str, days: object
) -> DataFrame:
    """One row describing a ledger run, computed as a single aggregate over tagged rows.

    ``files`` is the file catalog of the run, ``currencies`` their currencies, ``upserted`` the ledger
    after the upserts and before pruning.
    """
    cutoff = F.lit(retention_cutoff(as_of, days))
    f = files.join(currencies, "object_key", "left").select(
        F.lit("file").alias("_kind"),
        "object_key",
        "delivered_at",
        "report_date",
        "reject_reason",
        "currency",
        F.lit(None).cast("string").alias("tag"),
        F.lit(None).cast("boolean").alias("_pruned"),
        F.lit(None).cast("date").alias("_max_date"),
    )
    pairs = upserted.select("tag", "report_date").distinct()
    tags = pairs.groupBy("tag").agg(F.max("report_date").alias("_max_date"))
    p = pairs.select(
        F.lit("pair").alias("_kind"),
        F.lit(None).cast("string").alias("object_key"),
        F.lit(None).cast("timestamp").alias("delivered_at"),
        "report_date",
        F.lit(None).cast("string").alias("reject_reason"),
        F.lit(None).cast("string").alias("currency"),
        "tag",
        (F.col("report_date") < cutoff).alias("_pruned"),
        F.lit(None).cast("date").alias("_max_date"),
    )
    t = tags.select(
        F.lit("tag").alias("_kind"),
        F.lit(None).cast("string").alias("object_key"),
        F.lit(None).cast("timestamp").alias("delivered_at"),
        F.lit(None).cast("date").alias("report_date"),
        F.lit(None).cast("string").alias("reject_reason"),
        F.lit(None).cast("string").alias("currency"),
        "tag",
        F.lit(None).cast("boolean").alias("_pruned"),
        "_max_date",
    )
    rows = f.unionByName(p).unionByName(t)
    accepted = (F.col("_kind") == "file") & F.col("reject_reason").isNull()
    order = F.struct("delivered_at", "object_key")
    return rows.agg(
        F.count_if(accepted).cast("long").alias("files_accepted"),
        F.count_if((F.col("_kind") == "file") & F.col("reject_reason").isNotNull()).cast("long").alias("files_rejected"),
        F.count_if(F.col("_kind") == "tag").cast("long").alias("tags_updated"),
        F.count_if((F.col("_kind") == "pair") & F.col("_pruned")).cast("long").alias("entries_pruned"),
        F.count_if((F.col("_kind") == "tag") & (F.col("_max_date") < cutoff)).cast("long").alias("tags_emptied"),
        F.min_by(
            F.when(accepted & F.col("currency").isNotNull(), F.col("currency")),
            F.when(accepted & F.col("currency").isNotNull(), order),
        ).alias("currency_code"),
        F.max_by(F.when(accepted, F.col("report_date")), F.when(accepted, order)).alias("last_report_date"),
    )


def cost_tag_daily_totals(ledger: DataFrame) -> DataFrame:
    """Daily total per tag with the previous calendar day's total and the change.

    The previous day is found by an equi-join on (tag, date - 1), which splits a hot tag by date.
    """
    totals = ledger.groupBy("tag", "report_date").agg(F.sum("cost").cast(MONEY).alias("total"))
    prev = totals.select(
        "tag", F.date_add("report_date", 1).alias("report_date"), F.col("total").alias("prev_total")
    )
    return totals.join(prev, ["tag", "report_date"], "left").select(
        "tag",
        "report_date",
        "total",
        "prev_total",
        (F.col("total") - F.col("prev_total")).cast(MONEY).alias("change"),
    )


# ---------------------------------------------------------------- nested documents

DOCUMENT_SCHEMA = (
    "map<string, struct<TotalUnblendedCost: string, CostsByProduct: map<string, map<string, string>>>>"
)


def _money_text(c: Column) -> Column:
    """Money as a plain decimal string without redundant trailing zeros."""
    s = c.cast("string")
    return F.when(s.contains("."), F.regexp_replace(F.regexp_replace(s, "0+$", ""), r"\.$", "")).otherwise(s)


def _sorted_entries(c: Column) -> Column:
    """Sort an array of (k, v) structs by key; maps inside v cannot be compared, so compare keys only."""
    return F.array_sort(
        c, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0)
    )


def ledger_export(ledger: DataFrame) -> DataFrame:
    """One nested JSON document per tag: date -> {TotalUnblendedCost, CostsByProduct: product ->
    usage type -> cost}, money written as strings. A tag's document is bounded by its dates,
    products and usage types, not by the number of billing lines."""
    date_key = F.coalesce(F.date_format("report_date", "yyyy-MM-dd"), F.col("date_key")) if "date_key" in ledger.columns else F.date_format("report_date", "yyyy-MM-dd")
    rows = ledger.select("tag", date_key.alias("date_key"), "product", "usage_type", "cost")
    by_product = rows.groupBy("tag", "date_key", "product").agg(
        F.sum("cost").alias("_total"),
        F.map_from_entries(
            _sorted_entries(F.collect_list(F.struct(F.col("usage_type").alias("k"), _money_text(F.col("cost")).alias("v"))))
        ).alias("_usage"),
    )
    by_date = by_product.groupBy("tag", "date_key").agg(
        F.sum("_total").cast(MONEY).alias("_total"),
        F.map_from_entries(
            _sorted_entries(F.collect_list(F.struct(F.col("product").alias("k"), F.col("_usage").alias("v"))))
        ).alias("_products"),
    )
    entry = F.struct(
        F.col("date_key").alias("k"),
        F.struct(_money_text(F.col("_total")).alias("TotalUnblendedCost"), F.col("_products").alias("CostsByProduct")).alias("v"),
    )
    return by_date.groupBy("tag").agg(
        F.to_json(F.map_from_entries(_sorted_entries(F.collect_list(entry)))).alias("json")
    )


def ledger_import(documents: DataFrame) -> DataFrame:
    """Flatten per-tag ledger documents (tag, json) back to ledger rows.

    A document that is not exactly one JSON value fails the whole job instead of being skipped.
    ``report_date`` is null when a date key is not a date; ``date_key`` keeps the text.
    """
    broken = F.col("json").isNotNull() & json_value("json").isNull()
    checked = F.when(broken, F.raise_error(F.concat(F.lit("corrupt ledger document of tag "), F.coalesce("tag", F.lit("null"))))).otherwise(F.col("json"))
    parsed = documents.select("tag", F.from_json(checked, DOCUMENT_SCHEMA, {"mode": "FAILFAST"}).alias("doc"))
    dates = parsed.select("tag", F.explode("doc").alias("date_key", "entry"))
    products = dates.select("tag", "date_key", F.explode("entry.CostsByProduct").alias("product", "usages"))
    usages = products.select("tag", "date_key", "product", F.explode("usages").alias("usage_type", "cost_text"))
    return usages.select(
        "tag",
        "date_key",
        F.try_to_date("date_key", "yyyy-MM-dd").alias("report_date"),
        "product",
        "usage_type",
        decimal_or_null("cost_text").alias("cost"),
    )


def ledger_metadata(summary: DataFrame, tag_key: str, days: object, updated_at: Column | None = None) -> DataFrame:
    """The document's metadata block: tag key, retention days, last date, update time and currency."""
    updated_at = updated_at if updated_at is not None else F.current_timestamp()
    return summary.select(
        F.lit("Daily cost per tag, product and usage type").alias("description"),
        F.lit(tag_key).alias("tag_key_used"),
        F.lit(retention_days(days)).alias("days_retained"),
        F.date_format("last_report_date", "yyyy-MM-dd").alias("last_processed_cur_date"),
        F.date_format(updated_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("last_updated_timestamp_utc"),
        F.col("currency_code"),
    )


# ---------------------------------------------------------------- arrivals


def cost_arrivals(envelopes: DataFrame, default_bucket: str = "default-bucket") -> DataFrame:
    """Files to load from relay envelopes: storage notifications (URL-encoded keys) and direct
    requests (``object_key``, not decoded). Every other shape, broken JSON included, is rejected."""
    envelopes = evaluate_once(envelopes, _v=json_value("body"))
    v = F.col("_v")
    rec = F.try_variant_get(v, "$.Records[0]", "map<string,variant>")
    top = F.try_variant_get(v, "$", "map<string,variant>")
    is_s3 = F.coalesce(F.array_contains(F.map_keys(rec), "s3"), F.lit(False))
    is_direct = F.coalesce(F.array_contains(F.map_keys(top), "object_key"), F.lit(False))
    s3_key = F.try_variant_get(v, "$.Records[0].s3.object.key", "string")
    bucket = (
        F.when(is_s3, F.try_variant_get(v, "$.Records[0].s3.bucket.name", "string"))
        .when(is_direct, F.coalesce(F.try_variant_get(v, "$.bucket", "string"), F.lit(default_bucket)))
    )
    key = (
        F.when(is_s3, F.coalesce(F.try_url_decode(s3_key), s3_key))
        .when(is_direct, F.try_variant_get(v, "$.object_key", "string"))
    )
    status = F.when(is_s3 | is_direct, F.lit("accepted")).otherwise(F.lit("rejected"))
    return envelopes.select("seq", bucket.alias("bucket"), key.alias("key"), status.alias("status"))


def cost_tag_variants(ledger: DataFrame) -> DataFrame:
    """Ledger tags that differ only in case or in white space at their ends, under their common form, with each tag's cost."""
    tags = ledger.groupBy("tag").agg(F.sum("cost").cast(MONEY).alias("cost")).withColumn("owner", F.lower(trim_text("tag")))
    shared = tags.groupBy("owner").agg(F.count("*").alias("_n")).where("_n > 1")
    return tags.join(shared, "owner").select("owner", "tag", "cost")
