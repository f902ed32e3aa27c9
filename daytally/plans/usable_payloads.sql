-- Usability and reason per distinct payload.
SELECT DISTINCT payload_id, subject_id, report_date, feed, request_key,
    reason IS NULL AS usable, reason
FROM (
    SELECT *,
        CASE WHEN error IS NOT NULL OR status IS NULL THEN 'error'
             WHEN status <> 200 THEN 'http_' || status
             WHEN feed <> 'trending' AND (body IS NULL OR NOT coalesce(json_valid(body), false)) THEN 'parse'
        END AS reason
    FROM feed_payloads
)
