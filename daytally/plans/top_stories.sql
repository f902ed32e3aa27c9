-- Up to five stories scoring at least 50 among the first 30 ranked ids.
WITH ids AS (
    SELECT subject_id, report_date, i + 1 AS rank, json_extract_string(body, '$[' || i || ']') AS request_key
    FROM ({{latest_payloads}}), range(0, 30) r(i)
    WHERE feed = 'story_ids' AND json_type(body) = 'ARRAY' AND i < json_array_length(body)
), s AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id, report_date, request_key ORDER BY payload_id DESC) AS rn
        FROM feed_payloads
        WHERE feed = 'story' AND error IS NULL AND status = 200 AND coalesce(json_valid(body), false)
    ) WHERE rn = 1 AND json_type(body) = 'OBJECT'
), j AS (
    SELECT ids.subject_id, ids.report_date, ids.rank, ids.request_key, s.body,
        coalesce(CAST(json_extract(s.body, '$.score') AS DOUBLE), 0) AS score
    FROM ids JOIN s ON s.subject_id = ids.subject_id AND s.report_date = ids.report_date AND s.request_key = ids.request_key
), k AS (
    SELECT *, row_number() OVER (PARTITION BY subject_id, report_date ORDER BY rank) AS n FROM j WHERE score >= 50
)
SELECT subject_id, report_date, CAST(rank AS INTEGER) AS rank, CAST(request_key AS BIGINT) AS story_id,
    coalesce(nullif(json_extract_string(body, '$.title'), ''), '无标题') AS title,
    CASE WHEN json_extract_string(body, '$.url') IS NULL OR json_extract_string(body, '$.url') IN ('', 'null')
         THEN 'https://news.ycombinator.com/item?id=' || request_key ELSE json_extract_string(body, '$.url') END AS url,
    CAST(trunc(score) AS BIGINT) AS score
FROM k WHERE n <= 5
