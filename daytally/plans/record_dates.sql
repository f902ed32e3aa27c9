-- Dates as written for ISO ...Z and space-and-offset timestamps.
WITH r AS (SELECT DISTINCT export_id, seq, start_date, end_date, creation_date FROM health_records),
d AS (
    SELECT export_id, seq, list_transform([start_date, end_date, creation_date], lambda s:
        CASE WHEN (regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z')
                   OR (regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})? [+-][0-9]{2}:?[0-9]{2}')
                       AND substr(replace(s, ':', ''), -4, 2)::INT <= 23 AND substr(s, -2, 2)::INT <= 59))
              AND try_strptime(substr(s, 1, 10) || ' ' || substr(s, 12, 8), '%Y-%m-%d %H:%M:%S') IS NOT NULL
              AND substr(s, 12, 2)::INT <= 23 AND substr(s, 15, 2)::INT <= 59 AND substr(s, 18, 2)::INT <= 59
             THEN CAST(substr(s, 1, 10) AS DATE) END) AS days
    FROM r
)
SELECT export_id, seq, days[1] AS start_day, days[2] AS end_day, days[3] AS creation_day,
    days[1] IS NOT NULL AND days[2] IS NOT NULL AND days[3] IS NOT NULL AS valid
FROM d
