-- Task block per subject and day with its fallback bullet.
WITH k AS (SELECT DISTINCT subject_id, report_date FROM feed_payloads),
p AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subject_id, report_date ORDER BY payload_id DESC) AS rn
        FROM feed_payloads WHERE feed = 'issues'
    ) WHERE rn = 1
), e AS (
    SELECT subject_id, report_date, i + 1 AS pos, json_extract(body, '$[' || i || ']') AS el
    FROM p, range(0, 20) r(i)
    WHERE error IS NULL AND status = 200 AND coalesce(json_valid(body), false) AND json_type(body) = 'ARRAY'
      AND i < json_array_length(body)
), items AS (
    SELECT subject_id, report_date,
        string_agg('- [' || regexp_replace(coalesce(nullif(json_extract_string(el, '$.title'), ''), '无标题'), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
                   || '](' || coalesce(json_extract_string(el, '$.html_url'), '') || ')', chr(10) ORDER BY pos) AS lines
    FROM e
    WHERE json_type(el) = 'OBJECT'
      AND (json_extract(el, '$.pull_request') IS NULL OR json_type(el, '$.pull_request') = 'NULL')
      AND regexp_replace(coalesce(json_extract_string(el, '$.title'), ''), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> 'Dependency Dashboard'
    GROUP BY subject_id, report_date
)
SELECT k.subject_id, k.report_date,
    '## 📋 今日任务' || chr(10) || chr(10) || CASE
        WHEN p.payload_id IS NULL THEN '- 任务功能未配置（需 GITHUB_TOKEN 且在项目目录下运行）'
        WHEN p.error IS NOT NULL THEN '- ' || p.error
        WHEN p.status IS NULL THEN '- 请求失败'
        WHEN p.status <> 200 THEN '- HTTP ' || p.status
        WHEN p.body IS NULL OR NOT coalesce(json_valid(p.body), false) THEN '- 解析失败'
        ELSE coalesce(items.lines, '- 没有待办任务，轻松的一天！') END AS text
FROM k
LEFT JOIN p ON p.subject_id = k.subject_id AND p.report_date = k.report_date
LEFT JOIN items ON items.subject_id = k.subject_id AND items.report_date = k.report_date
