-- Last line of every traceback, counted once per event.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM log_events WHERE contains(message, 'Traceback (most recent call last):')),
l AS (SELECT log_group, ts_ms, list_filter(list_transform(string_split(message, chr(10)), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                                           lambda x: x <> '')[-1] AS error FROM e)
SELECT log_group, error, COUNT(*) AS events, MIN(ts_ms) AS first_ts_ms, MAX(ts_ms) AS last_ts_ms FROM l GROUP BY log_group, error
