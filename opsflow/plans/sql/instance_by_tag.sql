-- Each Name tag resolved to its live instance with the latest capture (ties to the greatest id),
-- with the public DNS name when non-empty, else the private one; a name with no live instance
-- keeps a row with nulls.
WITH latest AS (
  SELECT resource_id, max(captured_at) AS captured_at, arg_max(item, captured_at) AS item FROM inventory
  WHERE resource_type = 'instance' GROUP BY resource_id),
i AS (
  SELECT captured_at,
         json_extract_string(item, '$.InstanceId') AS instance_id,
         json_extract_string(item, '$.State.Name') AS state,
         json_extract_string(item, '$.PublicDnsName') AS public_dns,
         json_extract_string(item, '$.PrivateDnsName') AS private_dns,
         CAST(json_extract(item, '$.Tags') AS JSON[]) AS tags
  FROM latest),
named AS (
  SELECT DISTINCT i.*, json_extract_string(t.tag, '$.Value') AS name_tag
  FROM i, unnest(i.tags) AS t(tag)
  WHERE json_extract_string(t.tag, '$.Key') = 'Name' AND json_extract_string(t.tag, '$.Value') IS NOT NULL),
names AS (SELECT DISTINCT name_tag FROM named),
live AS (
  SELECT *, row_number() OVER (PARTITION BY name_tag ORDER BY captured_at DESC, instance_id DESC) AS k
  FROM named WHERE state IS NULL OR state NOT IN ('terminated', 'shutting-down'))
SELECT n.name_tag, l.instance_id,
       CASE WHEN l.instance_id IS NULL THEN NULL
            WHEN l.public_dns IS NOT NULL AND l.public_dns <> '' THEN l.public_dns ELSE l.private_dns END AS dns
FROM names n LEFT JOIN live l ON l.name_tag = n.name_tag AND l.k = 1
