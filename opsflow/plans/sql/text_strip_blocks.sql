-- Start-up scripts of launch templates (latest capture): base64 decoded as UTF-8 (null when that
-- fails), every marked block removed, then trimmed of white space.
WITH t AS (
  SELECT resource_id, arg_max(item, captured_at) AS item FROM inventory
  WHERE resource_type = 'launch_template' GROUP BY resource_id),
d AS (
  SELECT json_extract_string(item, '$.LaunchTemplateName') AS name,
         TRY(decode(TRY(from_base64(json_extract_string(item, '$.UserData'))))) AS text
  FROM t)
SELECT name,
       regexp_replace(regexp_replace(text, '(?s)# BEGIN-LAB\n.*?# END-LAB\n', '', 'g'), '^\s+|\s+$', '', 'g') AS text
FROM d
