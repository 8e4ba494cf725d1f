-- Checkout and orbit events since 2026-04-01 UTC that hold both 'ERROR' and 'Traceback'.
SELECT DISTINCT ON (log_group, event_id) log_group, event_id, log_stream, ts_ms, message
FROM log_events
WHERE log_group IN ('/svc/checkout-api', '/fn/orbit') AND ts_ms >= 1775001600000
  AND contains(message, 'ERROR') AND contains(message, 'Traceback')
