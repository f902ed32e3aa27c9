-- One row per subject and local day with the seven catalogue metrics,
-- rounded as the daily table shows them.
WITH s AS ({{health_samples}}),
red AS (
    SELECT subject_id, day, metric,
        sum(dec_value) AS total, count(*) AS n,
        arg_max(dbl_value, (wall, export_id, seq)) AS last_value
    FROM s
    GROUP BY subject_id, day, metric
)
SELECT
    subject_id, day AS "Date",
    max(CASE WHEN metric = 'BodyMass' THEN last_value END) AS BodyMass,
    max(CASE WHEN metric = 'BodyMassIndex' THEN last_value END) AS BodyMassIndex,
    max(CASE WHEN metric = 'DistanceWalkingRunning' THEN printf('%.1f', CAST(total AS DOUBLE))::DOUBLE END) AS DistanceWalkingRunning,
    max(CASE WHEN metric = 'StepCount' THEN round_even(CAST(total AS DOUBLE), 0)::BIGINT END) AS StepCount,
    max(CASE WHEN metric = 'FlightsClimbed' THEN round_even(CAST(total AS DOUBLE), 0)::BIGINT END) AS FlightsClimbed,
    max(CASE WHEN metric = 'ActiveEnergyBurned' THEN printf('%.1f', CAST(total AS DOUBLE))::DOUBLE END) AS ActiveEnergyBurned,
    max(CASE WHEN metric = 'HeartRate' THEN round_even(CAST(total AS DOUBLE) / n, 0)::BIGINT END) AS HeartRate
FROM red
GROUP BY subject_id, day
