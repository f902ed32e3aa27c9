-- Per-subject CSV lines of the daily rollup: header, then days in order.
WITH d AS ({{health_daily_rollup}})
SELECT DISTINCT subject_id, 1 AS line_no,
    'Date,BodyMass,BodyMassIndex,DistanceWalkingRunning,StepCount,FlightsClimbed,ActiveEnergyBurned,HeartRate' AS line
FROM d
UNION ALL
SELECT subject_id, CAST(row_number() OVER (PARTITION BY subject_id ORDER BY "Date") + 1 AS INTEGER),
    strftime("Date", '%Y-%m-%d') || ',' || coalesce(CAST(BodyMass AS VARCHAR), '') || ',' || coalesce(CAST(BodyMassIndex AS VARCHAR), '')
    || ',' || coalesce(printf('%.1f', DistanceWalkingRunning), '') || ',' || coalesce(CAST(StepCount AS VARCHAR), '')
    || ',' || coalesce(CAST(FlightsClimbed AS VARCHAR), '') || ',' || coalesce(printf('%.1f', ActiveEnergyBurned), '')
    || ',' || coalesce(CAST(HeartRate AS VARCHAR), '')
FROM d
