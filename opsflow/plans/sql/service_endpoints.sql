-- Every service instance with its namespace, service and URL (port 80 when absent); the instance
-- with the smallest id of each service is the chosen one.
WITH latest AS (
  SELECT resource_type, resource_id, arg_max(item, captured_at) AS item FROM inventory
  WHERE resource_type IN ('namespace', 'service', 'service_instance') GROUP BY resource_type, resource_id),
ns AS (SELECT json_extract_string(item, '$.Id') AS id, json_extract_string(item, '$.Name') AS name FROM latest WHERE resource_type = 'namespace'),
sv AS (SELECT json_extract_string(item, '$.Id') AS id, json_extract_string(item, '$.Name') AS name,
              json_extract_string(item, '$.NamespaceId') AS namespace_id FROM latest WHERE resource_type = 'service'),
si AS (SELECT json_extract_string(item, '$.Id') AS id, json_extract_string(item, '$.ServiceId') AS service_id,
              json_extract_string(item, '$.Attributes.AWS_INSTANCE_IPV4') AS ip,
              json_extract_string(item, '$.Attributes.AWS_INSTANCE_PORT') AS port
       FROM latest WHERE resource_type = 'service_instance')
SELECT ns.name AS namespace, sv.name AS service, si.id AS instance_id,
       'http://' || si.ip || ':' || COALESCE(si.port, '80') AS url,
       si.id = min(si.id) OVER (PARTITION BY sv.id) AS chosen
FROM si JOIN sv ON si.service_id = sv.id JOIN ns ON sv.namespace_id = ns.id
