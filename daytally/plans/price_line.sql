-- Gold and bitcoin prices.
WITH g AS (
    SELECT subject_id, report_date,
        regexp_replace(json_extract_string(body, '$.data.f43'), '^[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS f43
    FROM ({{latest_payloads}}) WHERE feed = 'gold'
), gp AS (
    SELECT subject_id, report_date, '黄金 ' || printf('%.2f', CAST(f43 AS DOUBLE) / 100) || ' 元/克' AS part
    FROM g WHERE regexp_full_match(f43, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
), b AS (
    SELECT subject_id, report_date, CAST(json_extract(body, '$.bitcoin.usd') AS DOUBLE) AS usd
    FROM ({{latest_payloads}})
    WHERE feed = 'bitcoin' AND json_type(body, '$.bitcoin.usd') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
), bp AS (
    SELECT subject_id, report_date,
        '比特币 $' || CASE WHEN usd >= 1000 THEN format('{:,.0f}', usd) ELSE format('{:,.2f}', usd) END || ' USD' AS part
    FROM b
)
SELECT coalesce(gp.subject_id, bp.subject_id) AS subject_id, coalesce(gp.report_date, bp.report_date) AS report_date,
    concat_ws('。', gp.part, bp.part) AS text
FROM gp FULL OUTER JOIN bp ON gp.subject_id = bp.subject_id AND gp.report_date = bp.report_date
