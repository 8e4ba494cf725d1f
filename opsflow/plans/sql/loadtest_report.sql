-- Load-test statistics per run and label and per run.
SELECT run_id, label, CASE WHEN GROUPING(label) = 0 THEN 'label' ELSE 'run' END AS level,
       COUNT(*) AS samples, COUNT(*) FILTER (WHERE NOT success) AS errors,
       100.0 * COUNT(*) FILTER (WHERE NOT success) / COUNT(*) AS error_pct,
       (MAX(ts_ms) - MIN(ts_ms)) / 1000.0 AS duration_s,
       CASE WHEN MAX(ts_ms) <> MIN(ts_ms) THEN COUNT(*) / ((MAX(ts_ms) - MIN(ts_ms)) / 1000.0) END AS throughput,
       AVG(elapsed_ms) AS avg_ms, MIN(elapsed_ms) AS min_ms, MAX(elapsed_ms) AS max_ms
FROM test_samples
GROUP BY GROUPING SETS ((run_id, label), (run_id))
