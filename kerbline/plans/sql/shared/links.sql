-- Each non-null foreign key value of each request, and whether its parent is missing.
links AS (
    SELECT
        'agency_code' AS column_name,
        upper(strip_accents(rtrim(agency_code, ' '))) AS link,
        link NOT IN (SELECT upper(strip_accents(rtrim(agency_code, ' '))) FROM agency) AS is_orphan
    FROM service_request
    UNION ALL
    SELECT 'category_id', category_id::VARCHAR,
        category_id NOT IN (SELECT category_id FROM problem_category)
    FROM service_request
    UNION ALL
    SELECT 'location_id', location_id::VARCHAR,
        location_id NOT IN (SELECT location_id FROM incident_location)
    FROM service_request
    WHERE location_id IS NOT NULL
)
