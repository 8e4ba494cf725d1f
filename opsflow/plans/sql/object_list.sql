-- Static assets of every bucket, without directory markers.
SELECT DISTINCT ON (bucket, key) bucket, key, size
FROM stored_objects
WHERE starts_with(key, 'static/') AND NOT suffix(key, '/')
