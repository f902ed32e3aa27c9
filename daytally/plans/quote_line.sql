-- The day's quote, stripped.
SELECT subject_id, report_date, t AS text FROM (
    SELECT subject_id, report_date,
        regexp_replace(json_extract_string(body, '$.data.text'), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t
    FROM ({{latest_payloads}}) WHERE feed = 'quote'
) WHERE t <> ''
