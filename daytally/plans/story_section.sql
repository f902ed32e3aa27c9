-- News block per subject and day, with its fallback line.
WITH k AS (SELECT DISTINCT subject_id, report_date FROM feed_payloads),
l AS (
    SELECT subject_id, report_date, string_agg('- [' || title || '](' || url || ')', chr(10) ORDER BY rank) AS lines
    FROM ({{top_stories}}) GROUP BY subject_id, report_date
)
SELECT k.subject_id, k.report_date, '## 🔥 Hacker News' || chr(10) || chr(10) || coalesce(l.lines, '暂无热门技术资讯') AS text
FROM k LEFT JOIN l ON l.subject_id = k.subject_id AND l.report_date = k.report_date
