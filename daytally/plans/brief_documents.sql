-- Stripped, non-empty briefs and their length in code points.
SELECT brief_id, subject_id, report_date, text, CAST(length(text) AS INTEGER) AS n_chars
FROM (
    SELECT brief_id, subject_id, report_date,
        regexp_replace(text, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS text
    FROM briefs
)
WHERE text <> ''
