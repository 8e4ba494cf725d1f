-- Source kind of each envelope from its JSON shape; the first matching rule wins, and key tests
-- are on presence, even with a null value.
WITH p AS (SELECT seq, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM envelopes),
e AS (SELECT seq, body, COALESCE(json_type(j) = 'OBJECT', false) AS is_object, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS j FROM p),
r AS (
  SELECT *, is_object AND json_type(j, '$.Records') = 'ARRAY' AND json_array_length(j, '$.Records') > 0 AS has_record
  FROM e)
SELECT seq,
  CASE
    WHEN NOT is_object THEN 'invalid'
    WHEN has_record AND json_type(j, '$.Records[0]') = 'OBJECT' AND json_exists(j, '$.Records[0].Sns') THEN 'sns'
    WHEN has_record AND json_extract_string(j, '$.Records[0].eventSource') = 'aws:sqs' THEN 'sqs'
    WHEN has_record AND json_type(j, '$.Records[0]') = 'OBJECT' AND json_exists(j, '$.Records[0].s3') THEN 's3'
    WHEN has_record AND json_type(j, '$.Records[0]') = 'OBJECT' AND json_exists(j, '$.Records[0].kinesis') THEN 'kinesis'
    WHEN has_record THEN 'api'
    WHEN json_exists(j, '$."CodePipeline.job"') THEN 'codepipeline'
    WHEN json_extract_string(j, '$.source') = 'aws.events' THEN 'events'
    WHEN json_type(j, '$.requestContext') = 'OBJECT' AND json_exists(j, '$.requestContext.elb') THEN 'elb'
    WHEN json_exists(j, '$.requestContext') THEN 'api'
    WHEN contains(body, 'AWS:EC2') THEN 'ec2'
    WHEN json_extract_string(j, '$.source') = 'aws:lambda' THEN 'lambda'
    ELSE 'api'
  END AS kind
FROM r
