-- Distinct billing lines with defaults for missing dimensions and a non-zero exact decimal cost.
WITH d AS (SELECT DISTINCT ON (object_key, line_no) * FROM cur_lines),
c AS (
  SELECT object_key, line_no,
         CASE WHEN tag_name IS NULL OR tag_name = '' THEN 'Untagged' ELSE tag_name END AS tag,
         CASE WHEN product_code IS NULL OR product_code = '' THEN 'UnknownProduct' ELSE product_code END AS product,
         CASE WHEN usage_type IS NULL OR usage_type = '' THEN 'UnknownUsageType' ELSE usage_type END AS usage_type,
         CASE WHEN regexp_matches(unblended_cost, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN TRY_CAST(regexp_replace(unblended_cost, '^\s+|\s+$', '', 'g') AS DECIMAL(38, 18)) END AS cost
  FROM d)
SELECT * FROM c WHERE cost IS NOT NULL AND cost <> 0
