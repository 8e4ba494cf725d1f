-- One summary of a ledger run from an empty ledger over every file, as of 2026-05-01 with 30 days
-- kept (cutoff 2026-04-01): files accepted and rejected, tags updated, (tag, date) entries pruned,
-- tags left empty, the currency of the earliest accepted file that has one, the last file's date.
WITH d AS (SELECT DISTINCT ON (object_key, line_no) * FROM cur_lines),
c AS (
  SELECT object_key, delivered_at,
         CAST(try_strptime(NULLIF(regexp_extract(object_key, '([0-9]{8})T[0-9]{6}Z', 1), ''), '%Y%m%d') AS DATE) AS report_date,
         CASE WHEN tag_name IS NULL OR tag_name = '' THEN 'Untagged' ELSE tag_name END AS tag,
         CASE WHEN product_code IS NULL OR product_code = '' THEN 'UnknownProduct' ELSE product_code END AS product,
         CASE WHEN usage_type IS NULL OR usage_type = '' THEN 'UnknownUsageType' ELSE usage_type END AS usage_type,
         CASE WHEN regexp_matches(unblended_cost, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(regexp_replace(unblended_cost, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 18)) END AS cost
  FROM d),
u AS (
  SELECT object_key, report_date, tag, product, usage_type, MAX(delivered_at) AS delivered_at,
         CAST(SUM(cost) AS DECIMAL(38, 18)) AS cost
  FROM c WHERE report_date IS NOT NULL AND cost IS NOT NULL AND cost <> 0
  GROUP BY object_key, report_date, tag, product, usage_type),
r AS (SELECT *, dense_rank() OVER (PARTITION BY tag, report_date ORDER BY delivered_at DESC, object_key DESC) AS k FROM u),
ledger AS (SELECT tag, report_date, product, usage_type, cost FROM r WHERE k = 1),
cfiles AS (SELECT object_key, bool_or(currency_code IS NOT NULL) AS has_code FROM cur_lines GROUP BY object_key),
lines AS (SELECT DISTINCT object_key, line_no, currency_code, pricing_currency FROM cur_lines),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY object_key ORDER BY line_no) AS rk FROM lines),
probe AS (
  SELECT r.object_key, r.line_no, CASE WHEN f.has_code THEN r.currency_code ELSE r.pricing_currency END AS cur
  FROM ranked r JOIN cfiles f USING (object_key) WHERE r.rk <= 10),
currency AS (
  SELECT f.object_key, (SELECT arg_min(p.cur, p.line_no) FROM probe p WHERE p.object_key = f.object_key AND p.cur IS NOT NULL AND p.cur <> '') AS currency
  FROM cfiles f),
catalog AS (
  SELECT object_key, MAX(delivered_at) AS delivered_at,
         CAST(try_strptime(NULLIF(regexp_extract(object_key, '([0-9]{8})T[0-9]{6}Z', 1), ''), '%Y%m%d') AS DATE) AS report_date
  FROM cur_lines GROUP BY object_key),
accepted AS (SELECT a.*, cu.currency FROM catalog a LEFT JOIN currency cu USING (object_key) WHERE a.report_date IS NOT NULL),
pairs AS (SELECT DISTINCT tag, report_date FROM ledger),
tags AS (SELECT tag, MAX(report_date) AS max_date FROM pairs GROUP BY tag)
SELECT
  (SELECT COUNT(*) FROM accepted) AS files_accepted,
  (SELECT COUNT(*) FROM catalog WHERE report_date IS NULL) AS files_rejected,
  (SELECT COUNT(*) FROM tags) AS tags_updated,
  (SELECT COUNT(*) FROM pairs WHERE report_date < DATE '2026-04-01') AS entries_pruned,
  (SELECT COUNT(*) FROM tags WHERE max_date < DATE '2026-04-01') AS tags_emptied,
  (SELECT currency FROM accepted WHERE currency IS NOT NULL ORDER BY delivered_at, object_key LIMIT 1) AS currency_code,
  (SELECT report_date FROM accepted ORDER BY delivered_at DESC, object_key DESC LIMIT 1) AS last_report_date
