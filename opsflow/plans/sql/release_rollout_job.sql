-- What the later stages' buckets hold once each app's newest release is restored into them.
WITH objects AS (SELECT DISTINCT ON (bucket, key) * FROM stored_objects),
newest AS (
  SELECT split_part(key, '/', 1) AS app, arg_max(decode(body), (last_modified, key)) AS doc
  FROM objects WHERE bucket = 'release-manifests' AND split_part(key, '/', -1) = 'manifest.json' GROUP BY app),
entries AS (
  SELECT app, json_extract_string(doc, '$.Version') AS version, json_extract_string(e.entry, '$[0]') AS bucket,
         json_extract_string(e.entry, '$[3]') AS state
  FROM newest, unnest(CAST(json_extract(doc, '$.ListS3') AS JSON[])) AS e(entry)),
named AS (
  SELECT DISTINCT app, version, bucket, state IS NOT NULL AND state <> 'dev' AS later,
         CASE WHEN bucket LIKE '%-dev' OR bucket LIKE '%-test' THEN regexp_replace(bucket, '^(.+)-[^-]*$', '\1')
              ELSE regexp_replace(bucket, '^(.+)-[^-]*-[^-]*$', '\1') END AS base_bucket
  FROM entries),
plain AS (SELECT bucket, key, octet_length(body) AS size FROM objects WHERE NOT suffix(key, '.metadata.json') AND NOT suffix(key, '/')),
restored AS (
  SELECT t.app, t.version, t.bucket, p.key, p.size FROM named t
  JOIN named d ON d.app = t.app AND d.base_bucket = t.base_bucket AND suffix(d.bucket, '-dev')
  JOIN plain p ON p.bucket = d.bucket WHERE t.later),
held AS (SELECT t.app, t.version, t.bucket, p.key, p.size FROM named t JOIN plain p ON p.bucket = t.bucket WHERE t.later)
SELECT app, version, bucket, key,
       CASE WHEN r.size IS NULL THEN 'keep' WHEN h.size IS NULL THEN 'new' ELSE 'overwrite' END AS action,
       COALESCE(r.size, h.size) AS size
FROM restored r FULL JOIN held h USING (app, version, bucket, key)
