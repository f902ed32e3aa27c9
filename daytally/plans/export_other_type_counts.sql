-- Workout and ActivitySummary nodes per export.
SELECT subject_id, export_id,
    count(DISTINCT seq) FILTER (WHERE kind = 'w') AS workouts,
    count(DISTINCT seq) FILTER (WHERE kind = 'a') AS activity_summaries
FROM (
    SELECT subject_id, export_id, seq, 'w' AS kind FROM workouts
    UNION ALL SELECT subject_id, export_id, seq, 'a' FROM activity_summaries
)
GROUP BY subject_id, export_id
