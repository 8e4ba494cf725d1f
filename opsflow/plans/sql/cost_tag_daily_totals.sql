-- Daily totals per tag in the retained ledger, with the previous calendar day's total and the change.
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
t AS (SELECT tag, report_date, CAST(SUM(cost) AS DECIMAL(38, 18)) AS total FROM ledger
      WHERE report_date >= DATE '2026-04-01' GROUP BY tag, report_date)
SELECT t.tag, t.report_date, t.total, p.total AS prev_total, CAST(t.total - p.total AS DECIMAL(38, 18)) AS change
FROM t LEFT JOIN t AS p ON p.tag = t.tag AND p.report_date = t.report_date - INTERVAL 1 DAY
