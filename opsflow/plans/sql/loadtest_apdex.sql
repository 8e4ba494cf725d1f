-- Each sample scored by success and response time; the score is the mean of 1, one half and 0.
WITH s AS (
  SELECT run_id, label, CASE WHEN NOT success OR elapsed_ms IS NULL OR elapsed_ms > 1500 THEN 0
                             WHEN elapsed_ms > 500 THEN 0.5 ELSE 1 END AS score
  FROM test_samples)
SELECT run_id, label, COUNT(*) FILTER (score = 1) AS satisfied, COUNT(*) FILTER (score = 0.5) AS tolerated,
       COUNT(*) FILTER (score = 0) AS frustrated, AVG(score) AS apdex
FROM s GROUP BY run_id, label
