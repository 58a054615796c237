WITH $staged,
$cells
SELECT
    'not_null' AS rule_name,
    unnest(['unique_key', 'created_date', 'agency', 'agency_name', 'problem']) AS column_name,
    count(*) - unnest(
        [count(request_id), count(created_at), count(agency), count(agency_name), count(problem)]
    ) AS violations
FROM parsed
UNION ALL
SELECT
    'max_length',
    column_name,
    count(*) FILTER (
        if(column_name = 'resolution_description', strlen(trim(cell, ' ')), length(trim(cell, ' ')))
        > length_limit
    )
FROM limits LEFT JOIN cells USING (column_name)
GROUP BY column_name
UNION ALL
SELECT 'primary_key', 'unique_key', count(request_id) - count(DISTINCT request_id) FROM parsed
UNION ALL
SELECT 'foreign_key', 'agency', count(parsed.agency)
FROM parsed
ANTI JOIN agency AS stored
    ON upper(strip_accents(rtrim(agency_code, ' ')))
        = upper(strip_accents(trim(parsed.agency, ' ')))
