-- Steps, weight, running, coding time and bookmarks per subject and week.
WITH h AS (
    SELECT subject_id, date_trunc('week', "Date") AS week, sum("StepCount") AS steps,
        arg_max("BodyMass", "Date") FILTER (WHERE "BodyMass" IS NOT NULL) AS weight
    FROM ({{health_daily_rollup}}) GROUP BY ALL
), u AS (
    SELECT subject_id, started_at, distance_km, min(utc_offset_min) AS off
    FROM runs WHERE distance_km > 0 AND isfinite(distance_km) GROUP BY ALL
), r AS (
    SELECT subject_id, date_trunc('week', make_timestamp(epoch_us(started_at) + CAST(off AS BIGINT) * 60000000)) AS week,
        count(*) AS n, sum(CAST(distance_km AS DECIMAL(30, 10))) AS km
    FROM u GROUP BY ALL
), c AS (
    SELECT subject_id, date_trunc('week', make_timestamp(epoch_us(started_at) + 28800000000)) AS week,
        sum(CAST(seconds AS DECIMAL(30, 10))) AS s
    FROM coding_sessions WHERE seconds > 0 AND isfinite(seconds) GROUP BY ALL
), b AS (
    SELECT subject_id, date_trunc('week', make_timestamp(epoch_us(added_at) + 28800000000)) AS week, count(*) AS n
    FROM bookmarks GROUP BY ALL
), k AS (
    SELECT subject_id, week FROM h UNION SELECT subject_id, week FROM r
    UNION SELECT subject_id, week FROM c UNION SELECT subject_id, week FROM b
)
SELECT subject_id, CAST(week AS DATE) AS week, CAST(h.steps AS BIGINT) AS steps, h.weight,
    coalesce(r.n, 0) AS n_runs, CAST(coalesce(r.km, 0) AS DOUBLE) AS run_km,
    CAST(coalesce(c.s, 0) AS DOUBLE) AS coding_s, coalesce(b.n, 0) AS n_bookmarks
FROM k LEFT JOIN h USING (subject_id, week) LEFT JOIN r USING (subject_id, week)
    LEFT JOIN c USING (subject_id, week) LEFT JOIN b USING (subject_id, week)
