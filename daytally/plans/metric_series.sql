-- Last-wins key/value series from per-metric CSV lines.
SELECT subject_id, metric, key, arg_max(value, (file_id, line_no)) AS value
FROM (
    SELECT subject_id, metric, file_id, line_no,
        string_split(line, ',')[1] AS key,
        coalesce(string_split(line, ',')[2], '') AS value
    FROM metric_csv_lines
    WHERE line_no > 1 AND line <> ''
)
GROUP BY subject_id, metric, key
