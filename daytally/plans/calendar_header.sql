-- Title and year-progress line per subject and report date.
WITH k AS (
    SELECT DISTINCT subject_id, report_date,
        dayofyear(report_date) AS n,
        dayofyear(make_date(year(report_date), 12, 31)) AS t
    FROM feed_payloads
)
SELECT subject_id, report_date,
    '# 📅 每日简报 - ' || strftime(report_date, '%Y年%m月%d日') || ' '
    || ['星期一', '星期二', '星期三', '星期四', '星期五', '星期六', '星期日'][isodow(report_date)]
    || chr(10) || chr(10)
    || year(report_date) || ' 年已过去 ' || printf('%.1f', n / t * 100) || '% (' || n || '/' || t
    || ')，今年还剩下 ' || (t - n) || ' 天，要珍惜时间哦！' AS text
FROM k
