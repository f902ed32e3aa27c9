-- Direct children whose tag an export is not expected to hold.
SELECT DISTINCT subject_id, export_id, seq, tag
FROM export_nodes
WHERE parent_tag IS NULL
  AND tag NOT IN ('Record', 'ActivitySummary', 'Workout', 'Export', 'ExportDate', 'Me')
