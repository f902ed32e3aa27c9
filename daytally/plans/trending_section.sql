-- Trending block per subject and day with links.
SELECT subject_id, report_date,
    '## 📊 GitHub ' || any_value(label) || ' Trending' || chr(10) || chr(10)
    || string_agg('- [' || name || '](' || url || ')', chr(10) ORDER BY rank) AS text
FROM ({{trending_links}})
GROUP BY subject_id, report_date
