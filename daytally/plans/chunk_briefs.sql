-- Message chunks of at most 4096 characters, cut at the last newline that fits.
WITH RECURSIVE d AS (
    SELECT brief_id,
        regexp_replace(text, '(?m)^#{1,6}[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', '', 'g') AS text
    FROM ({{brief_documents}})
), c AS (
    SELECT brief_id, 0 AS chunk_no, CAST(NULL AS VARCHAR) AS chunk, text AS rest FROM d
    UNION ALL
    SELECT brief_id, chunk_no + 1,
        CASE WHEN length(rest) <= 4096 THEN rest
             WHEN cut BETWEEN 1 AND 4096 THEN left(rest, cut)
             ELSE left(rest, 4096) END,
        CASE WHEN length(rest) <= 4096 THEN ''
             WHEN cut BETWEEN 1 AND 4096 THEN ltrim(substr(rest, cut + 1), chr(10))
             ELSE ltrim(substr(rest, 4097), chr(10)) END
    FROM (
        -- cut: index of the last newline among the first 4097 characters, -1 if none
        SELECT *,
            CASE WHEN strpos(left(rest, 4097), chr(10)) > 0
                 THEN length(regexp_extract(left(rest, 4097), '(?s)^(.*)\n', 1)) ELSE -1 END AS cut
        FROM c
        WHERE rest <> ''
    )
)
SELECT brief_id, chunk_no,
    CAST(count(*) OVER (PARTITION BY brief_id) AS INTEGER) AS n_chunks,
    CAST(length(chunk) AS INTEGER) AS n_chars, chunk AS text
FROM c
WHERE chunk_no > 0
