-- Accepted catalogue samples of health_records, one per (export_id, seq):
-- shortened metric, local day as written, wall-clock start, exact value and
-- duration in seconds.  Shared prefix of the rollup checks below.
WITH r AS (
    SELECT DISTINCT subject_id, export_id, seq, type, start_date, end_date, value
    FROM health_records
), p AS (
    SELECT
        subject_id, export_id, seq,
        CASE WHEN regexp_matches(type, '^HK.*TypeIdentifier(.+)$')
             THEN regexp_extract(type, '^HK.*TypeIdentifier(.+)$', 1) ELSE type END AS metric,
        start_date, end_date,
        regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS v,
        value
    FROM r
), t AS (
    SELECT *,
        regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})? [+-][0-9]{4}')
          AND try_strptime(substr(start_date, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
          AND substr(start_date, 12, 2)::INT <= 23 AND substr(start_date, 15, 2)::INT <= 59 AND substr(start_date, 18, 2)::INT <= 59
          AND substr(start_date, -4, 2)::INT <= 23 AND substr(start_date, -2, 2)::INT <= 59 AS start_ok,
        regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})? [+-][0-9]{4}')
          AND try_strptime(substr(end_date, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
          AND substr(end_date, 12, 2)::INT <= 23 AND substr(end_date, 15, 2)::INT <= 59 AND substr(end_date, 18, 2)::INT <= 59
          AND substr(end_date, -4, 2)::INT <= 23 AND substr(end_date, -2, 2)::INT <= 59 AS end_ok,
        regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS num_ok
    FROM p
    WHERE metric IN ('BodyMass', 'BodyMassIndex', 'DistanceWalkingRunning', 'StepCount',
                     'FlightsClimbed', 'ActiveEnergyBurned', 'HeartRate')
)
SELECT
    subject_id, export_id, seq, metric,
    CAST(substr(start_date, 1, 10) AS DATE) AS day,
    regexp_extract(start_date, '^([^ ]+ [^ ]+)', 1) AS wall,
    CAST(v AS DECIMAL(30, 10)) AS dec_value,
    CAST(v AS DOUBLE) AS dbl_value,
    (CAST(epoch(strptime(substr(end_date, 1, 19), '%Y-%m-%d %H:%M:%S')) AS BIGINT)
       - (CASE WHEN substr(end_date, -5, 1) = '-' THEN -1 ELSE 1 END)
         * (substr(end_date, -4, 2)::INT * 3600 + substr(end_date, -2, 2)::INT * 60))
    - (CAST(epoch(strptime(substr(start_date, 1, 19), '%Y-%m-%d %H:%M:%S')) AS BIGINT)
       - (CASE WHEN substr(start_date, -5, 1) = '-' THEN -1 ELSE 1 END)
         * (substr(start_date, -4, 2)::INT * 3600 + substr(start_date, -2, 2)::INT * 60)) AS duration_s
FROM t
WHERE start_ok AND end_ok AND value IS NOT NULL AND num_ok
