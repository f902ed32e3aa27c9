-- Per subject, report date and feed: the usable payload with the greatest payload_id
-- (stories excluded; they are picked per story id).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, report_date, feed ORDER BY payload_id DESC) AS rn
    FROM feed_payloads
    WHERE error IS NULL AND status = 200 AND feed <> 'story'
      AND (feed = 'trending' OR coalesce(json_valid(body), false))
)
WHERE rn = 1
