-- Direct children per export and tag across the four node tables.
SELECT subject_id, export_id, tag, count(*) AS n
FROM (
    SELECT DISTINCT subject_id, export_id, seq, tag FROM (
        SELECT subject_id, export_id, seq, 'Record' AS tag FROM health_records
        UNION ALL SELECT subject_id, export_id, seq, 'Workout' FROM workouts
        UNION ALL SELECT subject_id, export_id, seq, 'ActivitySummary' FROM activity_summaries
        UNION ALL SELECT subject_id, export_id, seq, tag FROM export_nodes WHERE parent_tag IS NULL
    )
)
GROUP BY subject_id, export_id, tag
