-- Weight rows as typed CSV text: quoted, escaped date; bare numbers.
SELECT subject_id, startDate,
    '"' || replace(replace(startDate, '\', '\\'), '"', '\"') || '",'
    || coalesce(CAST(weight AS VARCHAR), '') || ',' || coalesce(CAST(bmi AS VARCHAR), '') AS line
FROM ({{weight_bmi_merge}})
