-- Yesterday, month and year distances from the running feed.
WITH r AS (
    SELECT subject_id, report_date, json_extract(body, '$.stats.period_stats') AS p
    FROM ({{latest_payloads}}) WHERE feed = 'running' AND json_type(body) = 'OBJECT'
), v AS (
    SELECT subject_id, report_date,
        list_transform(['yesterday', 'month', 'year'], lambda k:
            coalesce(CASE WHEN regexp_full_match(regexp_replace(json_extract_string(p, '$.' || k || '.total_distance'), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
                                                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                          THEN CAST(regexp_replace(json_extract_string(p, '$.' || k || '.total_distance'), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END, 0)) AS km
    FROM r WHERE json_type(p) = 'OBJECT' AND len(json_keys(p)) > 0
)
SELECT subject_id, report_date,
    CASE WHEN km[1] > 0 THEN '昨天跑了 ' || printf('%.2f', km[1]) || ' 公里' ELSE '昨天没跑' END || '；'
    || CASE WHEN km[2] > 0 THEN '本月跑了 ' || printf('%.2f', km[2]) || ' 公里' ELSE '本月没跑' END || '；'
    || CASE WHEN km[3] > 0 THEN '今年跑了 ' || printf('%.2f', km[3]) || ' 公里' ELSE '今年没跑' END AS text
FROM v
