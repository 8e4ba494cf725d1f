-- Items after every PATCH with a non-empty text ID: each attribute keeps the value of the latest
-- patch that sets it (absent or null leaves it as it was).
WITH p AS (
  SELECT seq, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM kv_requests WHERE http_method = 'PATCH'),
q AS (
  SELECT seq, json_extract_string(j, '$.ID') AS id,
         CASE WHEN json_type(j, '$.IP') <> 'NULL' THEN json_extract_string(j, '$.IP') END AS ip,
         CASE WHEN json_type(j, '$.PingStatus') <> 'NULL' THEN json_extract_string(j, '$.PingStatus') END AS ping_status
  FROM p WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ID') = 'VARCHAR' AND json_extract_string(j, '$.ID') <> ''),
items AS (
  SELECT id, arg_max(ip, seq) FILTER (WHERE ip IS NOT NULL) AS ip,
         arg_max(ping_status, seq) FILTER (WHERE ping_status IS NOT NULL) AS ping_status
  FROM q GROUP BY id)
SELECT id, ip, ping_status FROM items
