-- Images (latest capture) tagged with a retired scaling group, one that has no instances left, with
-- one row per device snapshot, or one row without a snapshot.
WITH latest AS (
  SELECT resource_type, resource_id, arg_max(item, captured_at) AS item FROM inventory
  WHERE resource_type IN ('auto_scaling_group', 'image') GROUP BY resource_type, resource_id),
retired AS (
  SELECT DISTINCT json_extract_string(item, '$.AutoScalingGroupName') AS group_name FROM latest
  WHERE resource_type = 'auto_scaling_group' AND json_array_length(json_extract(item, '$.Instances')) = 0),
images AS (
  SELECT json_extract_string(item, '$.ImageId') AS image_id,
         json_extract_string(list_filter(CAST(json_extract(item, '$.Tags') AS JSON[]),
                                         lambda t: json_extract_string(t, '$.Key') = 'Group')[1], '$.Value') AS group_name,
         list_filter(list_transform(CAST(json_extract(item, '$.BlockDeviceMappings') AS JSON[]),
                                    lambda d: json_extract_string(d, '$.Ebs.SnapshotId')),
                     lambda x: x IS NOT NULL) AS snaps
  FROM latest WHERE resource_type = 'image')
SELECT i.group_name, i.image_id,
       unnest(CASE WHEN i.snaps IS NULL OR len(i.snaps) = 0 THEN [NULL::VARCHAR] ELSE i.snaps END) AS snapshot_id
FROM images i JOIN retired r ON r.group_name = i.group_name
