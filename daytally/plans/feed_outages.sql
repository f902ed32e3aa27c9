-- Series of report dates on which a feed had no usable payload, from one row per subject, feed and report date.
WITH p AS ({{usable_payloads}}),
k AS (
    SELECT subject_id, report_date, row_number() OVER (PARTITION BY subject_id ORDER BY report_date) AS no
    FROM (SELECT DISTINCT subject_id, report_date FROM feed_payloads)
), f AS (
    SELECT subject_id, feed, min(report_date) AS since FROM p GROUP BY ALL
), d AS (
    SELECT k.subject_id, f.feed, k.report_date, k.no, p.payload_id, p.reason, coalesce(p.usable, false) AS usable
    FROM k JOIN f ON k.subject_id = f.subject_id AND k.report_date >= f.since
    LEFT JOIN p ON p.subject_id = k.subject_id AND p.feed = f.feed AND p.report_date = k.report_date
), down AS (
    SELECT subject_id, feed, report_date, no, count(DISTINCT payload_id) AS n, max(payload_id) AS top,
        arg_max(reason, payload_id) AS reason
    FROM d GROUP BY ALL HAVING NOT bool_or(usable)
), s AS (
    SELECT *, no - row_number() OVER (PARTITION BY subject_id, feed ORDER BY no) AS series FROM down
), latest AS (
    SELECT subject_id, max(report_date) AS last_date FROM k GROUP BY ALL
)
SELECT subject_id, feed, min(report_date) AS first_day, max(report_date) AS last_day,
    CAST(count(*) AS INTEGER) AS n_days, CAST(sum(n) AS BIGINT) AS n_failed, arg_max(reason, top) AS reason,
    max(report_date) = any_value(last_date) AS ongoing
FROM s JOIN latest USING (subject_id)
GROUP BY subject_id, feed, series
