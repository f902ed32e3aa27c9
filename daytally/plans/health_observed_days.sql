-- Subject days with accepted catalogue data and the number of distinct metrics.
WITH s AS ({{health_samples}})
SELECT subject_id, day, CAST(count(DISTINCT metric) AS INTEGER) AS n_metrics
FROM s
GROUP BY subject_id, day
