WITH $cells
SELECT
    name AS column_name,
    count(cells.column_name) - count(cell) AS null_values,
    count(*) FILTER (trim(cell, ' ') = '') AS empty_values,
    null_values + empty_values AS missing_values
FROM unnest(['unique_key', 'agency', 'agency_name', 'problem', 'created_date']) AS required (name)
LEFT JOIN cells ON cells.column_name = name
GROUP BY name
