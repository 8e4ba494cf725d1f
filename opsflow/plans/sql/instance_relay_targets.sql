-- Address of each Name tag by two rules: the DNS names of the first instance by resource_id, or the last non-empty value of each
-- DNS name by itself.
WITH latest AS (
  SELECT resource_id, arg_max(item, captured_at) AS item FROM inventory
  WHERE resource_type = 'instance' GROUP BY resource_id),
i AS (
  SELECT resource_id,
         nullif(json_extract_string(item, '$.PublicDnsName'), '') AS public_dns,
         nullif(json_extract_string(item, '$.PrivateDnsName'), '') AS private_dns,
         CAST(json_extract(item, '$.Tags') AS JSON[]) AS tags
  FROM latest),
named AS (
  SELECT DISTINCT i.* EXCLUDE tags, json_extract_string(t.tag, '$.Value') AS name_tag
  FROM i, unnest(i.tags) AS t(tag)
  WHERE json_extract_string(t.tag, '$.Key') = 'Name' AND json_extract_string(t.tag, '$.Value') IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name_tag ORDER BY resource_id) AS k FROM named),
picks AS (
  SELECT name_tag, 'first' AS pick, public_dns, private_dns FROM ranked WHERE k = 1
  UNION ALL
  SELECT name_tag, 'last_filled', arg_max(public_dns, resource_id) FILTER (public_dns IS NOT NULL),
         arg_max(private_dns, resource_id) FILTER (private_dns IS NOT NULL)
  FROM named GROUP BY name_tag)
SELECT *, coalesce(public_dns, private_dns) AS dns FROM picks
