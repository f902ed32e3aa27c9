-- Typed workouts: wall-clock start and end, elapsed seconds, parsed numbers.
WITH w AS (
    SELECT DISTINCT * FROM workouts
), t AS (
    SELECT *, list_transform([start_date, end_date], lambda s:
        CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})? [+-][0-9]{4}')
              AND try_strptime(substr(s, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
              AND substr(s, 12, 2)::INT <= 23 AND substr(s, 15, 2)::INT <= 59 AND substr(s, 18, 2)::INT <= 59
              AND substr(s, -4, 2)::INT <= 23 AND substr(s, -2, 2)::INT <= 59
             THEN strptime(substr(s, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS wall,
        list_transform([start_date, end_date], lambda s:
            (CASE WHEN substr(s, -5, 1) = '-' THEN -1 ELSE 1 END) * (substr(s, -4, 2)::INT * 3600 + substr(s, -2, 2)::INT * 60)) AS off
    FROM w
)
SELECT subject_id, export_id, seq, workout_activity_type, source_name,
    wall[1] AS start_local, wall[2] AS end_local,
    CAST(epoch(wall[2]) AS BIGINT) - off[2] - (CAST(epoch(wall[1]) AS BIGINT) - off[1]) AS elapsed_s,
    CASE WHEN regexp_full_match(regexp_replace(duration, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(duration, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS duration,
    duration_unit,
    CASE WHEN regexp_full_match(regexp_replace(total_distance, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(total_distance, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS total_distance,
    total_distance_unit,
    CASE WHEN regexp_full_match(regexp_replace(total_energy_burned, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(total_energy_burned, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS total_energy_burned,
    total_energy_burned_unit
FROM t
