-- Days, best place and longest run of consecutive days of each trending repository.
WITH t AS (
    SELECT subject_id, report_date, request_key,
        regexp_extract_all(body, 'href="/([a-zA-Z0-9_.-]+/[a-zA-Z0-9_.-]+)"', 1) AS names
    FROM ({{latest_payloads}}) WHERE feed = 'trending'
), m AS (
    SELECT subject_id, report_date, request_key, name, min(i) AS i
    FROM (SELECT *, unnest(names) AS name, unnest(range(1, len(names) + 1)) AS i FROM t)
    WHERE lower(split_part(name, '/', 1)) NOT IN (
        'about', 'apps', 'blog', 'collections', 'contact', 'enterprise', 'explore', 'features',
        'login', 'orgs', 'pricing', 'settings', 'signup', 'sponsors', 'topics', 'trending')
    GROUP BY ALL
), p AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, report_date ORDER BY i) AS place,
        CASE WHEN request_key = '' THEN 'All' ELSE upper(left(request_key, 1)) || lower(substr(request_key, 2)) END AS label
    FROM m
), d AS (
    SELECT DISTINCT label, name, report_date FROM p
), s AS (
    -- a streak begins on each date without the date before it
    SELECT a.label, a.name, a.report_date,
        (SELECT count(*) FROM d b WHERE b.label = a.label AND b.name = a.name AND b.report_date <= a.report_date
            AND NOT EXISTS (SELECT 1 FROM d c WHERE c.label = b.label AND c.name = b.name AND c.report_date = b.report_date - 1)) AS streak
    FROM d a
), l AS (
    SELECT label, name, max(n) AS longest FROM (SELECT label, name, streak, count(*) AS n FROM s GROUP BY ALL) GROUP BY ALL
)
SELECT label, name, CAST(count(DISTINCT report_date) AS INTEGER), min(report_date), max(report_date),
    CAST(min(place) AS INTEGER), CAST(any_value(longest) AS INTEGER)
FROM p JOIN l USING (label, name) GROUP BY label, name
