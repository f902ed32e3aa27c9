-- Whole digest per subject and report date, assembled from the section statements.
WITH h AS ({{calendar_header}}),
w AS ({{weather_line}}), pr AS ({{price_line}}), c AS ({{coding_line}}), r AS ({{running_line}}),
t AS ({{task_section}}),
b AS (
    SELECT subject_id, report_date,
        '## 🔖 昨日收藏' || chr(10) || chr(10) || string_agg('- [' || title || '](' || url || ')', chr(10) ORDER BY pos) AS text
    FROM ({{bookmark_items}}) GROUP BY subject_id, report_date
),
g AS ({{trending_section}}), s AS ({{story_section}}), po AS ({{poem_line}}), q AS ({{quote_line}}),
o AS (
    SELECT h.subject_id, h.report_date,
        concat_ws(chr(10), '- 今日天气。' || w.text, '- 今日指数。' || pr.text, '- 昨日编程。' || c.text, '- 昨日跑步。' || r.text) AS bullets
    FROM h
    LEFT JOIN w USING (subject_id, report_date) LEFT JOIN pr USING (subject_id, report_date)
    LEFT JOIN c USING (subject_id, report_date) LEFT JOIN r USING (subject_id, report_date)
)
SELECT h.subject_id, h.report_date, doc AS text, CAST(length(doc) AS INTEGER) AS n_chars
FROM (
    SELECT h.subject_id, h.report_date, concat_ws(chr(10) || chr(10),
        h.text,
        CASE WHEN o.bullets <> '' THEN '## 📈 今日概览' || chr(10) || chr(10) || o.bullets END,
        t.text, b.text, g.text, s.text,
        '## 📜 今日诗词' || chr(10) || chr(10) || po.text,
        '---' || chr(10) || '✨ Have a great day! ' || coalesce(q.text, '')) AS doc
    FROM h
    JOIN o USING (subject_id, report_date)
    JOIN t USING (subject_id, report_date)
    JOIN s USING (subject_id, report_date)
    LEFT JOIN b USING (subject_id, report_date)
    LEFT JOIN g USING (subject_id, report_date)
    LEFT JOIN po USING (subject_id, report_date)
    LEFT JOIN q USING (subject_id, report_date)
) h
