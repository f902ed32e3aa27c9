-- The archived digests with their year and month folders.
SELECT subject_id, report_date, text, n_chars,
    CAST(year(report_date) AS INTEGER) AS year, lpad(CAST(month(report_date) AS VARCHAR), 2, '0') AS month
FROM ({{daily_digest}})
