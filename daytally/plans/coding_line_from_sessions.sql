-- Coding line per subject and report date computed from raw sessions.
WITH s AS ({{coding_time_share}}),
d AS (
    SELECT subject_id, report_date, any_value(total) AS total,
        string_agg(CASE WHEN editor <> '' THEN editor || ' ' || CAST(trunc(percent) AS BIGINT) || '%' END, '，' ORDER BY pos)
            FILTER (WHERE pos <= 3) AS parts
    FROM s GROUP BY subject_id, report_date
), t AS (
    SELECT *, floor(total / 3600) AS h, floor((total - floor(total / 3600) * 3600) / 60) AS m FROM d
)
SELECT subject_id, report_date,
    '花了 ' || concat_ws(' ',
        CASE WHEN h > 0 THEN CAST(h AS BIGINT) || ' 小时' END,
        CASE WHEN m > 0 THEN CAST(m AS BIGINT) || ' 分钟' END,
        CASE WHEN total < 60 THEN CAST(floor(total - h * 3600 - m * 60) AS BIGINT) || ' 秒' END)
    || CASE WHEN parts IS NOT NULL AND parts <> '' THEN '。' || parts ELSE '' END AS text
FROM t
