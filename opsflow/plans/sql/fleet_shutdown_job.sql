-- Ordered plan to take down each scaling group that has a member in service.
WITH latest AS (
  SELECT resource_type, resource_id, arg_max(item, captured_at) AS item FROM inventory
  WHERE resource_type IN ('auto_scaling_group', 'instance', 'image') GROUP BY resource_type, resource_id),
members AS (
  SELECT json_extract_string(g.item, '$.AutoScalingGroupName') AS group_name, json_extract_string(m.member, '$.InstanceId') AS id
  FROM latest g, unnest(CAST(json_extract(g.item, '$.Instances') AS JSON[])) AS m(member)
  WHERE g.resource_type = 'auto_scaling_group' AND json_extract_string(m.member, '$.LifecycleState') = 'InService'),
images AS (
  SELECT DISTINCT json_extract_string(t.tag, '$.Value') AS group_name, i.item
  FROM latest i, unnest(CAST(json_extract(i.item, '$.Tags') AS JSON[])) AS t(tag)
  WHERE i.resource_type = 'image' AND json_extract_string(t.tag, '$.Key') = 'Group'
    AND json_extract_string(t.tag, '$.Value') IN (SELECT group_name FROM members)),
steps AS (
  SELECT m.group_name, 1 AS step, 'snapshot_volume' AS action, json_extract_string(i.item, '$.BlockDeviceMappings[0].Ebs.VolumeId') AS resource_id
  FROM members m JOIN latest i ON i.resource_type = 'instance' AND json_extract_string(i.item, '$.InstanceId') = m.id
  UNION SELECT group_name, 2, 'scale_to_zero', group_name FROM members
  UNION SELECT group_name, 3, 'terminate_instance', id FROM members
  UNION SELECT group_name, 4, 'deregister_image', json_extract_string(item, '$.ImageId') FROM images
  UNION SELECT group_name, 5, 'delete_snapshot', json_extract_string(d.device, '$.Ebs.SnapshotId')
  FROM images, unnest(CAST(json_extract(item, '$.BlockDeviceMappings') AS JSON[])) AS d(device))
SELECT * FROM steps WHERE group_name IS NOT NULL AND resource_id IS NOT NULL
