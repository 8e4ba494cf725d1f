-- Every run's samples minute by minute.
SELECT run_id, time_bucket(INTERVAL 1 MINUTE, epoch_ms(ts_ms)) AS minute, COUNT(*) AS samples, COUNT(*) FILTER (NOT success) AS errors,
       AVG(elapsed_ms) AS avg_ms, COUNT(DISTINCT thread_name) AS threads, CAST(SUM(bytes) AS BIGINT) AS bytes
FROM test_samples GROUP BY run_id, minute
