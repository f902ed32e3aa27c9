-- First five repository links of each day's trending page.
WITH t AS (
    SELECT subject_id, report_date, request_key,
        regexp_extract_all(body, 'href="/([a-zA-Z0-9_.-]+)/([a-zA-Z0-9_.-]+)"', 1) AS o,
        regexp_extract_all(body, 'href="/([a-zA-Z0-9_.-]+)/([a-zA-Z0-9_.-]+)"', 2) AS r
    FROM ({{latest_payloads}}) WHERE feed = 'trending'
), m AS (
    SELECT subject_id, report_date, request_key, i, o[i] || '/' || o2 AS name
    FROM (SELECT *, unnest(range(1, len(o) + 1)) AS i FROM t), LATERAL (SELECT r[i] AS o2)
    WHERE lower(o[i]) NOT IN ('about', 'apps', 'blog', 'collections', 'contact', 'enterprise', 'explore', 'features',
                              'login', 'orgs', 'pricing', 'settings', 'signup', 'sponsors', 'topics', 'trending')
), f AS (
    SELECT subject_id, report_date, request_key, name, min(i) AS first_i FROM m GROUP BY ALL
), k AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, report_date ORDER BY first_i) AS rank FROM f
)
SELECT subject_id, report_date, CAST(rank AS INTEGER) AS rank, name, 'https://github.com/' || name AS url,
    CASE WHEN request_key = '' THEN 'All' ELSE upper(left(request_key, 1)) || lower(substr(request_key, 2)) END AS label
FROM k WHERE rank <= 5
