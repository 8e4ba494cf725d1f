-- Tag totals per file and date, each next to the total of the file delivered before it for that date.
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
t AS (
  SELECT tag, report_date, object_key, MAX(delivered_at) AS delivered_at, CAST(SUM(cost) AS DECIMAL(38, 18)) AS new_total
  FROM c WHERE report_date IS NOT NULL AND cost IS NOT NULL AND cost <> 0 GROUP BY tag, report_date, object_key),
p AS (
  SELECT *, lag(object_key) OVER w AS replaced_key, lag(new_total) OVER w AS old_total
  FROM t WINDOW w AS (PARTITION BY tag, report_date ORDER BY delivered_at, object_key))
SELECT tag, report_date, object_key, replaced_key, old_total, new_total, CAST(new_total - old_total AS DECIMAL(38, 18)) AS change
FROM p WHERE replaced_key IS NOT NULL
