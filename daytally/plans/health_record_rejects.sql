-- Rejected health records with the first failing reason.
WITH r AS (
    SELECT DISTINCT export_id, seq, subject_id, type, start_date, end_date, value FROM health_records
), t AS (
    SELECT *,
        CASE WHEN regexp_matches(type, '^HK.*TypeIdentifier(.+)$')
             THEN regexp_extract(type, '^HK.*TypeIdentifier(.+)$', 1) ELSE type END AS metric,
        coalesce(regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})? [+-][0-9]{4}')
          AND try_strptime(substr(start_date, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
          AND substr(start_date, 12, 2)::INT <= 23 AND substr(start_date, 15, 2)::INT <= 59 AND substr(start_date, 18, 2)::INT <= 59
          AND substr(start_date, -4, 2)::INT <= 23 AND substr(start_date, -2, 2)::INT <= 59, false) AS start_ok,
        coalesce(regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})? [+-][0-9]{4}')
          AND try_strptime(substr(end_date, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
          AND substr(end_date, 12, 2)::INT <= 23 AND substr(end_date, 15, 2)::INT <= 59 AND substr(end_date, 18, 2)::INT <= 59
          AND substr(end_date, -4, 2)::INT <= 23 AND substr(end_date, -2, 2)::INT <= 59, false) AS end_ok,
        coalesce(regexp_full_match(regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
            '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS num_ok
    FROM r
)
SELECT export_id, seq, subject_id, type, value,
    CASE WHEN NOT start_ok THEN 'bad_start' WHEN NOT end_ok THEN 'bad_end' WHEN value IS NULL THEN 'missing_value'
         ELSE 'bad_value' END AS reason
FROM t
WHERE NOT start_ok OR NOT end_ok OR value IS NULL
   OR (metric IN ('BodyMass', 'BodyMassIndex', 'DistanceWalkingRunning', 'StepCount', 'FlightsClimbed',
                  'ActiveEnergyBurned', 'HeartRate') AND NOT num_ok)
