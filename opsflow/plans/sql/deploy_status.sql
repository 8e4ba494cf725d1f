-- Per capture: the status of the last stage, in list order, that has one (else 'N/A'), and the run
-- time as whole minutes and remaining seconds when both times are known.
WITH c AS (
  SELECT DISTINCT ON (pipeline_name, captured_at) * FROM deploy_states
  ORDER BY pipeline_name, captured_at, pipeline_version DESC),
d AS (
  SELECT *, CASE WHEN created IS NOT NULL AND updated IS NOT NULL
                 THEN (epoch_us(updated) - epoch_us(created)) // 1000000 END AS secs
  FROM c)
SELECT pipeline_name, captured_at,
       COALESCE(list_filter(stage_states, lambda s: s.latest_execution.status IS NOT NULL)[-1].latest_execution.status, 'N/A') AS status,
       CAST(secs // 60 AS BIGINT) AS minutes,
       CAST(secs % 60 AS BIGINT) AS seconds
FROM d
