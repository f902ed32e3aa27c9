-- The first 100 bookmarks of the day before each report date (UTC+8), minus blank URLs.
WITH b AS (
    SELECT subject_id, bookmark_id, added_at, url, title, website_title,
        CAST(CAST(make_timestamp(epoch_us(added_at) + 28800000000) AS DATE) + INTERVAL 1 DAY AS DATE) AS report_date
    FROM bookmarks
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY subject_id, report_date ORDER BY added_at, bookmark_id) AS INTEGER) AS pos
    FROM b
), f AS (
    SELECT *, regexp_replace(coalesce(url, ''), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS u FROM r WHERE pos <= 100
), t AS (
    SELECT *,
        CASE WHEN contains(u, '://') THEN regexp_extract(u, '://([^/?#]*)', 1) ELSE '' END AS host,
        trim(regexp_replace(regexp_extract(u, '://[^/?#]*([^?#]*)', 1), ';[^/]*$', ''), '/') AS gh,
        coalesce(nullif(regexp_replace(coalesce(nullif(title, ''), nullif(website_title, ''), ''), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '无标题') AS fallback
    FROM f WHERE u <> ''
)
SELECT subject_id, report_date, pos, bookmark_id,
    CASE WHEN length(tt) > 50 THEN left(tt, 49) || '…' ELSE tt END AS title, u AS url
FROM (SELECT *, CASE WHEN contains(lower(host), 'github.com') AND gh <> '' THEN gh ELSE fallback END AS tt FROM t)
