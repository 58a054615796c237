WITH declared (column_name, parent) AS (
    VALUES
        ('agency_code', 'agency'), ('category_id', 'problem_category'),
        ('location_id', 'incident_location')
),
$links
SELECT
    'service_request' AS table_name,
    column_name,
    parent AS referenced_table_name,
    column_name AS referenced_column_name,
    count(link) AS checked_rows,
    count(link) FILTER (is_orphan) AS orphans,
    count(DISTINCT link) FILTER (is_orphan) AS missing_keys
FROM declared LEFT JOIN links USING (column_name)
GROUP BY column_name, parent
