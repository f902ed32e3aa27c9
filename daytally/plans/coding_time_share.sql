-- Editor seconds and shares per subject and report date (local day at UTC+8, plus one).
WITH s AS (
    SELECT subject_id,
        CAST(CAST(make_timestamp(epoch_us(started_at) + 28800000000) AS DATE) + INTERVAL 1 DAY AS DATE) AS report_date,
        coalesce(editor, '') AS editor,
        CAST(seconds AS DECIMAL(30, 10)) AS seconds
    FROM coding_sessions
    WHERE seconds > 0
), e AS (
    SELECT subject_id, report_date, editor, sum(seconds) AS exact FROM s GROUP BY ALL
)
SELECT subject_id, report_date, editor,
    CAST(exact AS DOUBLE) AS seconds,
    CAST(sum(exact) OVER (PARTITION BY subject_id, report_date) AS DOUBLE) AS total,
    CAST(exact AS DOUBLE) / CAST(sum(exact) OVER (PARTITION BY subject_id, report_date) AS DOUBLE) * 100 AS percent,
    CAST(row_number() OVER (PARTITION BY subject_id, report_date ORDER BY exact DESC, editor) AS INTEGER) AS pos
FROM e
