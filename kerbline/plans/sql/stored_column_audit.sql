WITH rules (table_name, column_name, is_required, length_limit) AS (
    VALUES
        ('agency', 'agency_code', true, 20),
        ('agency', 'agency_name', true, 255),
        ('problem_category', 'category_id', true, NULL),
        ('problem_category', 'problem', true, 255),
        ('problem_category', 'problem_detail', false, 255),
        ('incident_location', 'location_id', true, NULL),
        ('incident_location', 'incident_address', false, 255),
        ('incident_location', 'city', false, 100),
        ('incident_location', 'borough', false, 100),
        ('incident_location', 'incident_zip', false, 20),
        ('service_request', 'request_id', true, NULL),
        ('service_request', 'agency_code', true, 20),
        ('service_request', 'category_id', true, NULL),
        ('service_request', 'created_date', true, NULL),
        ('service_request', 'status', false, 100),
        ('service_request', 'submission_channel', false, 100),
        ('service_request', 'location_type', false, 255),
        ('service_request', 'resolution_description', false, 65535)
),
stored AS (
    SELECT 'agency' AS table_name, COLUMNS(*)::VARCHAR FROM agency
    UNION ALL BY NAME
    SELECT 'problem_category' AS table_name, COLUMNS(*)::VARCHAR FROM problem_category
    UNION ALL BY NAME
    SELECT 'incident_location' AS table_name, COLUMNS(*)::VARCHAR FROM incident_location
    UNION ALL BY NAME
    SELECT 'service_request' AS table_name, COLUMNS(*)::VARCHAR FROM service_request
),
cells AS (
    SELECT
        table_name,
        column_name,
        cell IS NULL AS is_null,
        if(column_name = 'resolution_description', strlen(cell), length(cell)) AS size
    FROM stored UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
),
ruled AS (FROM rules LEFT JOIN cells USING (table_name, column_name))
SELECT table_name, column_name, 'not_null' AS rule_name, count(*) FILTER (is_null) AS violations
FROM ruled
WHERE is_required
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'max_length', count(*) FILTER (size > length_limit)
FROM ruled
WHERE length_limit IS NOT NULL
GROUP BY ALL
