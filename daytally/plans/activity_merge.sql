-- Step days with calories (one decimal) and distance (two decimals).
WITH s AS ({{metric_series}}),
n AS (
    SELECT subject_id, metric, key,
        CASE WHEN regexp_full_match(regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v
    FROM s
)
SELECT st.subject_id, st.key AS "Date", st.v AS Steps,
    CAST(printf('%.1f', ca.v) AS DOUBLE) AS Calories,
    CAST(printf('%.2f', di.v) AS DOUBLE) AS "Distance(km)"
FROM n st
LEFT JOIN n ca ON ca.subject_id = st.subject_id AND ca.key = st.key AND ca.metric = 'ActiveEnergyBurned'
LEFT JOIN n di ON di.subject_id = st.subject_id AND di.key = st.key AND di.metric = 'DistanceWalkingRunning'
WHERE st.metric = 'StepCount'
