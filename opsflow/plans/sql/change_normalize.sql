-- File changes without directory events; a move is a delete then an upload.
WITH c AS (SELECT DISTINCT ON (seq) * FROM file_changes WHERE NOT is_directory)
SELECT site, seq, 0 AS step, ts, event_type, 'upload' AS op, src_path AS path, is_placeholder, succeeded FROM c WHERE event_type IN ('created', 'modified')
UNION ALL
SELECT site, seq, 0, ts, event_type, 'delete', src_path, is_placeholder, succeeded FROM c WHERE event_type IN ('deleted', 'moved')
UNION ALL
SELECT site, seq, 1, ts, event_type, 'upload', dest_path, is_placeholder, succeeded FROM c WHERE event_type = 'moved'
