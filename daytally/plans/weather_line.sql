-- Weather line with the condition translated.
WITH w AS (
    SELECT subject_id, report_date, request_key,
        regexp_replace(coalesce(json_extract_string(body, '$.current_condition[0].weatherDesc[0].value'), ''), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS cond,
        coalesce(json_extract_string(body, '$.weather[0].mintempC'), 'N/A') AS lo,
        coalesce(json_extract_string(body, '$.weather[0].maxtempC'), 'N/A') AS hi
    FROM ({{latest_payloads}})
    WHERE feed = 'weather' AND json_type(body) = 'OBJECT'
)
SELECT subject_id, report_date,
    request_key || '：' || CASE cond
        WHEN 'Clear' THEN '晴朗' WHEN 'Sunny' THEN '晴朗' WHEN 'Partly cloudy' THEN '多云' WHEN 'Partly Cloudy' THEN '多云'
        WHEN 'Cloudy' THEN '阴天' WHEN 'Overcast' THEN '阴沉' WHEN 'Mist' THEN '雾' WHEN 'Fog' THEN '雾' WHEN 'Haze' THEN '雾霾'
        WHEN 'Light rain' THEN '小雨' WHEN 'Patchy rain possible' THEN '小雨' WHEN 'Moderate rain' THEN '中雨'
        WHEN 'Heavy rain' THEN '大雨' WHEN 'Light snow' THEN '小雪' WHEN 'Moderate snow' THEN '中雪' WHEN 'Heavy snow' THEN '大雪'
        WHEN 'Thundery outbreaks possible' THEN '可能有雷暴' ELSE cond END
    || '，' || lo || '°C - ' || hi || '°C' AS text
FROM w
