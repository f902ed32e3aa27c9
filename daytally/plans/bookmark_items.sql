-- Yesterday's bookmarks from the bookmarks feed with display titles.
WITH p AS (
    SELECT subject_id, report_date,
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$')
             WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results') END AS lst
    FROM ({{latest_payloads}}) WHERE feed = 'bookmarks'
), e AS (
    SELECT subject_id, report_date, i + 1 AS pos, json_extract(lst, '$[' || i || ']') AS el
    FROM p, range(0, 100) r(i)
    WHERE lst IS NOT NULL AND i < json_array_length(lst)
), f AS (
    SELECT *, regexp_replace(coalesce(json_extract_string(el, '$.url'), ''), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS u
    FROM e WHERE json_type(el) = 'OBJECT'
), t AS (
    SELECT *,
        CASE WHEN contains(u, '://') THEN regexp_extract(u, '://([^/?#]*)', 1) ELSE '' END AS host,
        trim(regexp_replace(regexp_extract(u, '://[^/?#]*([^?#]*)', 1), ';[^/]*$', ''), '/') AS gh,
        coalesce(nullif(regexp_replace(coalesce(nullif(json_extract_string(el, '$.title'), ''),
                                                nullif(json_extract_string(el, '$.website_title'), ''), ''),
                                       '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '无标题') AS fallback
    FROM f WHERE u <> ''
)
SELECT subject_id, report_date, CAST(pos AS INTEGER) AS pos,
    CASE WHEN length(tt) > 50 THEN left(tt, 49) || '…' ELSE tt END AS title, u AS url
FROM (SELECT *, CASE WHEN contains(lower(host), 'github.com') AND gh <> '' THEN gh ELSE fallback END AS tt FROM t)
