-- Each file's currency: the first non-empty value among its ten lowest line numbers.
WITH files AS (SELECT object_key, bool_or(currency_code IS NOT NULL) AS has_code FROM cur_lines GROUP BY object_key),
lines AS (SELECT DISTINCT object_key, line_no, currency_code, pricing_currency FROM cur_lines),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY object_key ORDER BY line_no) AS rk FROM lines),
probe AS (
  SELECT r.object_key, r.line_no, CASE WHEN f.has_code THEN r.currency_code ELSE r.pricing_currency END AS cur
  FROM ranked r JOIN files f USING (object_key) WHERE r.rk <= 10)
SELECT f.object_key, (SELECT arg_min(p.cur, p.line_no) FROM probe p WHERE p.object_key = f.object_key AND p.cur IS NOT NULL AND p.cur <> '') AS currency
FROM files f
