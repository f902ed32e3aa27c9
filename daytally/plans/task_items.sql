-- Open tasks from the newest usable issues payload whose body is an array.
WITH p AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id, report_date ORDER BY payload_id DESC) AS rn
        FROM feed_payloads
        WHERE feed = 'issues' AND error IS NULL AND status = 200 AND coalesce(json_valid(body), false)
          AND json_type(body) = 'ARRAY'
    ) WHERE rn = 1
), e AS (
    SELECT subject_id, report_date, i + 1 AS pos, json_extract(body, '$[' || i || ']') AS el
    FROM p, range(0, 20) r(i)
    WHERE i < json_array_length(body)
)
SELECT subject_id, report_date, CAST(pos AS INTEGER) AS pos,
    regexp_replace(coalesce(nullif(json_extract_string(el, '$.title'), ''), '无标题'), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS title,
    coalesce(json_extract_string(el, '$.html_url'), '') AS url
FROM e
WHERE json_type(el) = 'OBJECT'
  AND (json_extract(el, '$.pull_request') IS NULL OR json_type(el, '$.pull_request') = 'NULL')
  AND regexp_replace(coalesce(json_extract_string(el, '$.title'), ''), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'Dependency Dashboard'
