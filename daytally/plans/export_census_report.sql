-- The printed census per export: tags, fields and record types as sorted 'name: count' lines.
SELECT export_id, 'tags' AS section, string_agg(tag || ': ' || n, chr(10) ORDER BY tag COLLATE C) AS text
FROM ({{export_tag_counts}}) GROUP BY export_id
UNION ALL
SELECT export_id, 'fields', string_agg(attribute || ': ' || n, chr(10) ORDER BY attribute COLLATE C)
FROM ({{export_attribute_counts}}) GROUP BY export_id
UNION ALL
SELECT export_id, 'types', string_agg(metric || ': ' || n, chr(10) ORDER BY metric COLLATE C)
FROM ({{record_type_counts}}) GROUP BY export_id
