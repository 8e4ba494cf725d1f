-- Pages holding the literal '<html>' once lower-cased, with a 1,000-character preview.
SELECT DISTINCT domain, fetched_at, COALESCE(contains(lower(html), '<html>'), false) AS ok,
       CASE WHEN length(html) > 1000 THEN substring(html, 1, 1000) || '...' ELSE html END AS preview
FROM fetched_pages
