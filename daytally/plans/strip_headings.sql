-- Documents with heading marks removed at line starts.
SELECT brief_id, regexp_replace(text, '(?m)^#{1,6}[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g') AS text
FROM ({{brief_documents}})
