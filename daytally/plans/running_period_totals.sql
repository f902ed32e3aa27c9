-- Yesterday, month-to-date and year-to-date distance per subject and report date.
WITH k AS (SELECT DISTINCT subject_id, report_date FROM feed_payloads),
u AS (
    SELECT subject_id, started_at, distance_km, min(utc_offset_min) AS off
    FROM runs WHERE distance_km > 0 GROUP BY ALL
),
d AS (
    SELECT subject_id, CAST(make_timestamp(epoch_us(started_at) + CAST(off AS BIGINT) * 60000000) AS DATE) AS day,
        sum(CAST(distance_km AS DECIMAL(30, 10))) AS km
    FROM u GROUP BY ALL
),
t AS (
    SELECT k.subject_id, k.report_date,
        coalesce(sum(d.km) FILTER (WHERE d.day = k.report_date - INTERVAL 1 DAY), 0) AS y,
        coalesce(sum(d.km) FILTER (WHERE d.day BETWEEN date_trunc('month', k.report_date) AND k.report_date), 0) AS m,
        coalesce(sum(d.km) FILTER (WHERE d.day BETWEEN date_trunc('year', k.report_date) AND k.report_date), 0) AS yr
    FROM k LEFT JOIN d ON d.subject_id = k.subject_id
    GROUP BY k.subject_id, k.report_date
)
SELECT subject_id, report_date, CAST(y AS DOUBLE) AS yesterday_km, CAST(m AS DOUBLE) AS month_km, CAST(yr AS DOUBLE) AS year_km,
    CASE WHEN y > 0 THEN '昨天跑了 ' || printf('%.2f', CAST(y AS DOUBLE)) || ' 公里' ELSE '昨天没跑' END || '；'
    || CASE WHEN m > 0 THEN '本月跑了 ' || printf('%.2f', CAST(m AS DOUBLE)) || ' 公里' ELSE '本月没跑' END || '；'
    || CASE WHEN yr > 0 THEN '今年跑了 ' || printf('%.2f', CAST(yr AS DOUBLE)) || ' 公里' ELSE '今年没跑' END AS text
FROM t
