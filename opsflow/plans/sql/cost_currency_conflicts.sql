-- Dated files in another currency than the earliest delivered dated file that has one, with their cost.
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
first AS (SELECT currency FROM accepted WHERE currency IS NOT NULL ORDER BY delivered_at, object_key LIMIT 1)
SELECT a.object_key, a.report_date, a.currency, f.currency AS ledger_currency,
       CAST(COALESCE((SELECT SUM(c.cost) FROM c WHERE c.object_key = a.object_key), 0) AS DECIMAL(38, 18)) AS cost
FROM accepted a, first f WHERE a.currency <> f.currency
