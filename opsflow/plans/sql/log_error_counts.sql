-- Events and error events per log group and UTC hour, each event once.
SELECT log_group, date_trunc('hour', make_timestamp(ts_ms * 1000)) AS hour,
       COUNT(*) AS events, COUNT(*) FILTER (WHERE contains(message, 'ERROR') OR contains(message, 'Traceback')) AS errors
FROM (SELECT DISTINCT ON (event_id) * FROM log_events)
GROUP BY ALL
