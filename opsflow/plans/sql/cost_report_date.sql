-- Each billing file dated by the first 8-digit 'T' 6-digit 'Z' segment of its key.
SELECT object_key,
       CASE WHEN seg <> '' THEN CAST(try_strptime(seg, '%Y%m%d') AS DATE) END AS report_date,
       CASE WHEN seg = '' THEN 'no_date_segment'
            WHEN try_strptime(seg, '%Y%m%d') IS NULL THEN 'invalid_date' END AS reject_reason
FROM (SELECT DISTINCT object_key, regexp_extract(object_key, '([0-9]{8})T[0-9]{6}Z', 1) AS seg FROM cur_lines)
