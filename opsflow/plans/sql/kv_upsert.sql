-- The key-value table after every stored POST and PUT write: the latest write of each key.
WITH w AS (
  SELECT seq, http_method,
         json_extract(body, '$.Value') AS v
  FROM kv_requests
  WHERE http_method IN ('POST', 'PUT') AND json_valid(body) AND json_type(json_extract(body, '$.Value')) = 'ARRAY'
    AND json_array_length(json_extract(body, '$.Value')) = 2),
k AS (SELECT seq, http_method, json_extract_string(v, '$[0]') AS id, json_extract_string(v, '$[1]') AS value FROM w)
SELECT id, arg_max(value || ':' || http_method, seq) AS data
FROM k WHERE id IS NOT NULL AND id <> '' AND value IS NOT NULL
GROUP BY id
