-- Unrounded daily value, sample count and covered seconds per subject, day and metric.
WITH s AS ({{health_samples}})
SELECT
    subject_id, day, metric,
    CASE WHEN metric IN ('BodyMass', 'BodyMassIndex') THEN arg_max(dbl_value, (wall, export_id, seq))
         WHEN metric = 'HeartRate' THEN CAST(sum(dec_value) / count(*) AS DOUBLE)
         ELSE CAST(sum(dec_value) AS DOUBLE) END AS value,
    count(*) AS n_samples,
    CASE WHEN metric IN ('BodyMass', 'BodyMassIndex') THEN arg_max(duration_s, (wall, export_id, seq))
         ELSE sum(duration_s) END::BIGINT AS duration_s
FROM s
GROUP BY subject_id, day, metric
