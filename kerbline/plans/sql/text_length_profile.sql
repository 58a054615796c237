WITH $cells,
sized AS (
    SELECT *, if(column_name = 'resolution_description', strlen(cell), length(trim(cell, ' '))) AS n
    FROM cells
)
SELECT
    column_name,
    length_limit,
    max(n)::INT AS max_length,
    count(*) FILTER (n > length_limit) AS over_limit
FROM limits LEFT JOIN sized USING (column_name)
GROUP BY ALL
