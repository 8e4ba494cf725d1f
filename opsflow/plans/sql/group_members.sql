-- Members of each scaling group (latest capture) in service or pending, joined to their instance
-- (latest capture), with the first device's volume and the public address.
WITH latest AS (
  SELECT resource_type, resource_id, arg_max(item, captured_at) AS item FROM inventory
  WHERE resource_type IN ('auto_scaling_group', 'instance') GROUP BY resource_type, resource_id),
members AS (
  SELECT json_extract_string(g.item, '$.AutoScalingGroupName') AS group_name,
         json_extract_string(m.member, '$.InstanceId') AS instance_id,
         json_extract_string(m.member, '$.LifecycleState') AS lifecycle_state
  FROM latest g, unnest(CAST(json_extract(g.item, '$.Instances') AS JSON[])) AS m(member)
  WHERE g.resource_type = 'auto_scaling_group'),
instances AS (
  SELECT json_extract_string(item, '$.InstanceId') AS instance_id,
         json_extract_string(CAST(json_extract(item, '$.BlockDeviceMappings') AS JSON[])[1], '$.Ebs.VolumeId') AS volume_id,
         json_extract_string(item, '$.PublicIpAddress') AS public_ip
  FROM latest WHERE resource_type = 'instance')
SELECT DISTINCT m.group_name, m.instance_id, m.lifecycle_state, i.volume_id, i.public_ip
FROM members m JOIN instances i ON i.instance_id = m.instance_id
WHERE m.lifecycle_state IN ('InService', 'Pending')
