-- One row per action of every capture, in stage and action order (1-based); a stage without actions
-- gives one row with a null action position; missing names and statuses read 'N/A'.
WITH c AS (
  SELECT DISTINCT ON (pipeline_name, captured_at) * FROM deploy_states
  ORDER BY pipeline_name, captured_at, pipeline_version DESC),
st AS (
  SELECT pipeline_name, captured_at, stage_states, generate_subscripts(stage_states, 1) AS stage_pos FROM c),
s AS (SELECT pipeline_name, captured_at, stage_pos, stage_states[stage_pos] AS s FROM st),
a AS (
  SELECT pipeline_name, captured_at, stage_pos, s,
         unnest(CASE WHEN s.action_states IS NULL OR len(s.action_states) = 0 THEN [NULL::BIGINT]
                     ELSE range(1, len(s.action_states) + 1) END) AS action_pos
  FROM s)
SELECT pipeline_name, captured_at, CAST(stage_pos AS INTEGER) AS stage_pos,
       COALESCE(s.stage_name, 'N/A') AS stage_name,
       COALESCE(s.latest_execution.status, 'N/A') AS stage_status,
       CAST(action_pos AS INTEGER) AS action_pos,
       COALESCE(s.action_states[action_pos].action_name, 'N/A') AS action_name,
       COALESCE(s.action_states[action_pos].latest_execution.status, 'N/A') AS action_status,
       COALESCE(s.action_states[action_pos].latest_execution.summary, 'N/A') AS summary,
       COALESCE(s.action_states[action_pos].latest_execution.external_execution_url, 'N/A') AS url,
       s.action_states[action_pos].latest_execution.last_status_change AS changed_at
FROM a
