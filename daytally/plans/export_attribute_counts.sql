-- Direct children per export carrying each attribute name.
WITH n AS (
    SELECT subject_id, export_id, seq, list_filter([
        CASE WHEN type IS NOT NULL THEN 'type' END, CASE WHEN source_name IS NOT NULL THEN 'sourceName' END,
        CASE WHEN source_version IS NOT NULL THEN 'sourceVersion' END, CASE WHEN device IS NOT NULL THEN 'device' END,
        CASE WHEN unit IS NOT NULL THEN 'unit' END, CASE WHEN creation_date IS NOT NULL THEN 'creationDate' END,
        CASE WHEN start_date IS NOT NULL THEN 'startDate' END, CASE WHEN end_date IS NOT NULL THEN 'endDate' END,
        CASE WHEN value IS NOT NULL THEN 'value' END], lambda x: x IS NOT NULL) AS names
    FROM health_records
    UNION ALL
    SELECT subject_id, export_id, seq, list_filter([
        CASE WHEN source_name IS NOT NULL THEN 'sourceName' END, CASE WHEN source_version IS NOT NULL THEN 'sourceVersion' END,
        CASE WHEN device IS NOT NULL THEN 'device' END, CASE WHEN creation_date IS NOT NULL THEN 'creationDate' END,
        CASE WHEN start_date IS NOT NULL THEN 'startDate' END, CASE WHEN end_date IS NOT NULL THEN 'endDate' END,
        CASE WHEN workout_activity_type IS NOT NULL THEN 'workoutActivityType' END,
        CASE WHEN duration IS NOT NULL THEN 'duration' END, CASE WHEN duration_unit IS NOT NULL THEN 'durationUnit' END,
        CASE WHEN total_distance IS NOT NULL THEN 'totalDistance' END,
        CASE WHEN total_distance_unit IS NOT NULL THEN 'totalDistanceUnit' END,
        CASE WHEN total_energy_burned IS NOT NULL THEN 'totalEnergyBurned' END,
        CASE WHEN total_energy_burned_unit IS NOT NULL THEN 'totalEnergyBurnedUnit' END], lambda x: x IS NOT NULL)
    FROM workouts
    UNION ALL
    SELECT subject_id, export_id, seq, list_filter([
        CASE WHEN date_components IS NOT NULL THEN 'dateComponents' END,
        CASE WHEN active_energy_burned IS NOT NULL THEN 'activeEnergyBurned' END,
        CASE WHEN active_energy_burned_goal IS NOT NULL THEN 'activeEnergyBurnedGoal' END,
        CASE WHEN active_energy_burned_unit IS NOT NULL THEN 'activeEnergyBurnedUnit' END,
        CASE WHEN apple_exercise_time IS NOT NULL THEN 'appleExerciseTime' END,
        CASE WHEN apple_exercise_time_goal IS NOT NULL THEN 'appleExerciseTimeGoal' END,
        CASE WHEN apple_stand_hours IS NOT NULL THEN 'appleStandHours' END,
        CASE WHEN apple_stand_hours_goal IS NOT NULL THEN 'appleStandHoursGoal' END], lambda x: x IS NOT NULL)
    FROM activity_summaries
    UNION ALL
    SELECT subject_id, export_id, seq, map_keys(attrs) FROM export_nodes WHERE parent_tag IS NULL
)
SELECT subject_id, export_id, attribute, count(*) AS n
FROM (SELECT DISTINCT subject_id, export_id, seq, unnest(names) AS attribute FROM n)
GROUP BY subject_id, export_id, attribute
