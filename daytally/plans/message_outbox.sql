-- One message per chunk and active recipient of the brief's subject.
WITH c AS ({{chunk_briefs}}),
b AS (SELECT brief_id, subject_id FROM briefs),
r AS (
    SELECT recipient_id, subject_id, chat_id,
        CASE WHEN regexp_replace(coalesce(parse_mode, ''), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = ''
               OR lower(regexp_replace(parse_mode, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('none', 'no', 'off', 'false') THEN NULL
             ELSE regexp_replace(parse_mode, '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') END AS parse_mode
    FROM recipients WHERE active
)
SELECT c.brief_id, r.recipient_id, r.chat_id, c.chunk_no, c.n_chunks, c.n_chars, c.text, r.parse_mode,
    true AS disable_web_page_preview,
    CASE WHEN r.parse_mode IS NULL THEN json_object('chat_id', r.chat_id, 'text', c.text, 'disable_web_page_preview', true)
         ELSE json_object('chat_id', r.chat_id, 'text', c.text, 'disable_web_page_preview', true, 'parse_mode', r.parse_mode) END::VARCHAR AS payload
FROM c JOIN b ON b.brief_id = c.brief_id JOIN r ON r.subject_id = b.subject_id
