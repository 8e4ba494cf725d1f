-- Storage notifications with their object: a '.txt' key is looked up by (bucket, decoded key) and
-- its body, if valid UTF-8, becomes the message; other keys get a 'not .txt' message.
WITH p AS (SELECT seq, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM envelopes),
s3 AS (
  SELECT seq, json_extract_string(j, '$.Records[0].s3.bucket.name') AS bucket,
         json_extract_string(j, '$.Records[0].s3.object.key') AS raw_key
  FROM p
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.Records') = 'ARRAY' AND json_array_length(j, '$.Records') > 0
    AND json_type(j, '$.Records[0]') = 'OBJECT'
    AND NOT json_exists(j, '$.Records[0].Sns')
    AND COALESCE(json_extract_string(j, '$.Records[0].eventSource') <> 'aws:sqs', true)
    AND json_exists(j, '$.Records[0].s3')),
k AS (SELECT seq, bucket, COALESCE(TRY(url_decode(replace(raw_key, '+', ' '))), raw_key) AS key FROM s3),
o AS (SELECT DISTINCT ON (bucket, key) bucket, key, body FROM stored_objects WHERE key LIKE '%.txt'),
m AS (
  SELECT k.seq, k.bucket, k.key, COALESCE(k.key LIKE '%.txt', false) AS is_txt, o.key IS NOT NULL AS found,
         TRY(decode(o.body)) AS text, octet_length(o.body) AS bytes
  FROM k LEFT JOIN o ON o.bucket = k.bucket AND o.key = k.key)
SELECT seq, bucket, key,
       CASE WHEN NOT is_txt THEN 'not_text' WHEN NOT found THEN 'missing' WHEN text IS NOT NULL THEN 'text' ELSE 'bad_text' END AS status,
       CASE WHEN is_txt THEN CAST(bytes AS BIGINT) END AS size,
       CASE WHEN NOT is_txt THEN 'File ' || key || ' is not .txt' WHEN found THEN text END AS message
FROM m
