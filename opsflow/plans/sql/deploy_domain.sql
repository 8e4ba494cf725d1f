-- Each pipeline's domain: in its resource-list parameter (latest capture), the Domain of the first
-- DNS zone entry whose Domain is a non-empty string; null when none or the list is not JSON.
WITH p AS (
  SELECT resource_id, arg_max(item, captured_at) AS item FROM inventory
  WHERE resource_type = 'parameter' AND regexp_matches(resource_id, '^/pipelines/(.+)/resources$')
  GROUP BY resource_id),
l AS (
  SELECT regexp_extract(resource_id, '^/pipelines/(.+)/resources$', 1) AS pipeline_name,
         TRY_CAST(TRY_CAST(json_extract_string(item, '$.Value') AS JSON) AS JSON[]) AS entries
  FROM p)
SELECT pipeline_name,
       json_extract_string(list_filter(entries, lambda x: json_extract_string(x, '$.ResourceType') = 'aws_route53_zone'
                                                  AND json_type(x, '$.Domain') = 'VARCHAR'
                                                  AND json_extract_string(x, '$.Domain') <> '')[1], '$.Domain') AS domain
FROM l
