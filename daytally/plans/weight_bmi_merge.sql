-- Weight readings with the BMI of the same key, imputed at 160 cm when missing.
WITH s AS ({{metric_series}}),
n AS (
    SELECT subject_id, metric, key,
        CASE WHEN regexp_full_match(regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN CAST(regexp_replace(value, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DOUBLE) END AS v
    FROM s
)
SELECT w.subject_id, w.key AS startDate, w.v AS weight,
    coalesce(b.v, CAST(printf('%.1f', w.v * 10000 / 25600.0) AS DOUBLE)) AS bmi
FROM n w
LEFT JOIN n b ON b.subject_id = w.subject_id AND b.key = w.key AND b.metric = 'BodyMassIndex'
WHERE w.metric = 'BodyMass' AND w.v IS NOT NULL
