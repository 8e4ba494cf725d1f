-- Failed samples per run, label and response code, with their share of the label's failures and samples.
WITH e AS (
  SELECT run_id, label, COALESCE(response_code, '') AS response_code, COUNT(*) AS errors
  FROM test_samples WHERE NOT success GROUP BY ALL),
t AS (SELECT run_id, label, COUNT(*) AS samples, COUNT(*) FILTER (NOT success) AS failed FROM test_samples GROUP BY ALL)
SELECT e.run_id, e.label, e.response_code, e.errors, 100.0 * e.errors / t.failed AS pct_of_errors,
       100.0 * e.errors / t.samples AS pct_of_samples
FROM e JOIN t ON t.run_id = e.run_id AND t.label = e.label
