-- Activity, heart rate and weight per subject and month, from the daily rollup.
WITH d AS (
    SELECT *, CAST(date_trunc('month', "Date") AS DATE) AS month FROM ({{health_daily_rollup}})
), m AS (
    SELECT subject_id, month, CAST(count(*) AS INTEGER) AS n_days,
        avg("StepCount") AS steps_per_day, avg("HeartRate") AS heart_rate,
        sum("DistanceWalkingRunning") AS distance, sum("ActiveEnergyBurned") AS energy
    FROM d GROUP BY ALL
), w AS (
    SELECT subject_id, month, arg_max("BodyMass", "Date") AS weight
    FROM d WHERE "BodyMass" IS NOT NULL GROUP BY ALL
), c AS (
    SELECT *, weight - lag(weight) OVER (PARTITION BY subject_id ORDER BY month) AS weight_change FROM w
)
SELECT subject_id, month, n_days, steps_per_day, heart_rate, distance, energy, weight, weight_change
FROM m LEFT JOIN c USING (subject_id, month)
