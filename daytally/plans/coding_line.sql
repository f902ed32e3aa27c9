-- Yesterday's coding time and top editor shares from the coding feed.
WITH c AS (
    SELECT subject_id, report_date, body,
        coalesce(CAST(json_extract(body, '$.cumulative_total.seconds') AS DOUBLE), 0) AS secs,
        replace(replace(replace(replace(replace(replace(coalesce(json_extract_string(body, '$.cumulative_total.text'), ''),
            'hrs', '小时'), 'hr', '小时'), 'mins', '分钟'), 'min', '分钟'), 'secs', '秒'), 'sec', '秒') AS t
    FROM ({{latest_payloads}}) WHERE feed = 'coding' AND json_type(body) = 'OBJECT'
), e AS (
    SELECT *, list_transform(
        list_filter([0, 1, 2], lambda i: coalesce(json_extract_string(body, '$.data[0].editors[' || i || '].name'), '') <> ''
                    AND coalesce(CAST(json_extract(body, '$.data[0].editors[' || i || '].percent') AS DOUBLE), 0) > 0),
        lambda i: json_extract_string(body, '$.data[0].editors[' || i || '].name') || ' '
                  || CAST(trunc(CAST(json_extract(body, '$.data[0].editors[' || i || '].percent') AS DOUBLE)) AS BIGINT) || '%') AS parts
    FROM c
)
SELECT subject_id, report_date,
    CASE WHEN secs <= 0 THEN '昨天没写代码'
         ELSE '花了 ' || regexp_replace(t, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
              || CASE WHEN len(parts) > 0 THEN '。' || array_to_string(parts, '，') ELSE '' END END AS text
FROM e
