WITH $cells,
layout AS (
    SELECT column_name, row_number() OVER ()::INT AS column_position
    FROM (DESCRIBE staging_request)
)
SELECT
    column_name,
    column_position,
    count(cells.column_name) - count(cell) AS null_values,
    count(*) FILTER (trim(cell, ' ') = '') AS empty_values,
    count(DISTINCT nullif(trim(cell, ' '), '')) AS distinct_values,
    max(length(trim(cell, ' ')))::INT AS max_length
FROM layout LEFT JOIN cells USING (column_name)
GROUP BY ALL
