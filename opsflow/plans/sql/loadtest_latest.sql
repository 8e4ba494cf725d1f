-- Per run, the summariser line with the highest line number, parsed (no fallback when malformed),
-- or a 'waiting' row with the run's number of lines when it has none.
WITH d AS (SELECT DISTINCT ON (run_id, line_no) * FROM run_log_lines),
s AS (
  SELECT run_id, line_no, line,
         CASE WHEN contains(line, 'summary =') THEN 'final' WHEN contains(line, 'summary +') THEN 'incremental' END AS type
  FROM d WHERE contains(line, 'INFO o.a.j.r.Summariser: summary ')),
m AS (
  SELECT *, COALESCE(type = 'final' AND regexp_matches(line, 'summary\s+=\s+([0-9]+)\s+in\s+([0-9]+):([0-9]+):([0-9]+)\s+=\s+([0-9]+(?:\.[0-9]+)?)/s\s+Avg:\s+([0-9]+)\s+Min:\s+([0-9]+)\s+Max:\s+([0-9]+)\s+Err:\s+([0-9]+)\s+\(\s*([0-9]+(?:\.[0-9]+)?)%\)'), false) AS ok_final,
            COALESCE(type = 'incremental' AND regexp_matches(line, 'summary\s+\+\s+([0-9]+)\s+in\s+([0-9]+):([0-9]+):([0-9]+)\s+=\s+([0-9]+(?:\.[0-9]+)?)/s\s+Avg:\s+([0-9]+)\s+Min:\s+([0-9]+)\s+Max:\s+([0-9]+)\s+Err:\s+([0-9]+)\s+\(\s*([0-9]+(?:\.[0-9]+)?)%\)\s+Active:\s+([0-9]+)\s+Started:\s+([0-9]+)\s+Finished:\s+([0-9]+)'), false) AS ok_incr,
            regexp_extract(line, 'summary\s+=\s+([0-9]+)\s+in\s+([0-9]+):([0-9]+):([0-9]+)\s+=\s+([0-9]+(?:\.[0-9]+)?)/s\s+Avg:\s+([0-9]+)\s+Min:\s+([0-9]+)\s+Max:\s+([0-9]+)\s+Err:\s+([0-9]+)\s+\(\s*([0-9]+(?:\.[0-9]+)?)%\)', ['g1', 'g2', 'g3', 'g4', 'g5', 'g6', 'g7', 'g8', 'g9', 'g10']) AS f,
            regexp_extract(line, 'summary\s+\+\s+([0-9]+)\s+in\s+([0-9]+):([0-9]+):([0-9]+)\s+=\s+([0-9]+(?:\.[0-9]+)?)/s\s+Avg:\s+([0-9]+)\s+Min:\s+([0-9]+)\s+Max:\s+([0-9]+)\s+Err:\s+([0-9]+)\s+\(\s*([0-9]+(?:\.[0-9]+)?)%\)\s+Active:\s+([0-9]+)\s+Started:\s+([0-9]+)\s+Finished:\s+([0-9]+)', ['g1', 'g2', 'g3', 'g4', 'g5', 'g6', 'g7', 'g8', 'g9', 'g10', 'g11', 'g12', 'g13']) AS c
  FROM s),
p AS (
  SELECT run_id, line_no, split_part(line, ' INFO', 1) AS logged_at, type,
         TRY_CAST(CASE WHEN ok_final THEN f.g1 WHEN ok_incr THEN c.g1 END AS BIGINT) AS samples,
         TRY_CAST(CASE WHEN ok_final THEN f.g2 WHEN ok_incr THEN c.g2 END AS BIGINT) * 3600 + TRY_CAST(CASE WHEN ok_final THEN f.g3 WHEN ok_incr THEN c.g3 END AS BIGINT) * 60 + TRY_CAST(CASE WHEN ok_final THEN f.g4 WHEN ok_incr THEN c.g4 END AS BIGINT) AS seconds,
         TRY_CAST(CASE WHEN ok_final THEN f.g5 WHEN ok_incr THEN c.g5 END AS DOUBLE) AS throughput,
         TRY_CAST(CASE WHEN ok_final THEN f.g6 WHEN ok_incr THEN c.g6 END AS BIGINT) AS avg_ms,
         TRY_CAST(CASE WHEN ok_final THEN f.g7 WHEN ok_incr THEN c.g7 END AS BIGINT) AS min_ms,
         TRY_CAST(CASE WHEN ok_final THEN f.g8 WHEN ok_incr THEN c.g8 END AS BIGINT) AS max_ms,
         TRY_CAST(CASE WHEN ok_final THEN f.g9 WHEN ok_incr THEN c.g9 END AS BIGINT) AS errors,
         TRY_CAST(CASE WHEN ok_final THEN f.g10 WHEN ok_incr THEN c.g10 END AS DOUBLE) AS error_pct,
         CASE WHEN ok_final THEN 0 WHEN ok_incr THEN TRY_CAST(c.g11 AS BIGINT) END AS active,
         CASE WHEN ok_incr THEN TRY_CAST(c.g12 AS BIGINT) END AS started,
         CASE WHEN ok_incr THEN TRY_CAST(c.g13 AS BIGINT) END AS finished
  FROM m),
runs AS (SELECT run_id, COUNT(*) AS n FROM d GROUP BY run_id),
latest AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) = 1)
SELECT r.run_id, CASE WHEN l.run_id IS NULL THEN 'waiting' ELSE 'ok' END AS status,
       CASE WHEN l.run_id IS NULL THEN r.n END AS line_count,
       l.line_no, l.type, l.samples, l.seconds, l.throughput, l.avg_ms, l.errors, l.error_pct, l.active
FROM runs r LEFT JOIN latest l USING (run_id)
