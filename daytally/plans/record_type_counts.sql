-- Records per export and catalogue metric, copies counted once.
SELECT subject_id, export_id, metric, count(*) AS n
FROM (
    SELECT DISTINCT subject_id, export_id, seq,
        CASE WHEN regexp_matches(type, '^HK.*TypeIdentifier(.+)$')
             THEN regexp_extract(type, '^HK.*TypeIdentifier(.+)$', 1) ELSE type END AS metric
    FROM health_records
)
WHERE metric IN ('BodyMass', 'BodyMassIndex', 'DistanceWalkingRunning', 'StepCount',
                 'FlightsClimbed', 'ActiveEnergyBurned', 'HeartRate')
GROUP BY subject_id, export_id, metric
