WITH categories AS (
    SELECT
        category_id AS old_id,
        min(category_id) OVER (
            PARTITION BY [upper(strip_accents(rtrim(x, ' '))) FOR x IN [problem, problem_detail]]
        ) AS new_id
    FROM problem_category
),
locations AS (
    SELECT
        location_id AS old_id,
        min(location_id) OVER (
            PARTITION BY latitude, longitude, [
                upper(strip_accents(rtrim(x, ' ')))
                FOR x IN [incident_address, city, borough, incident_zip]
            ]
        ) AS new_id
    FROM incident_location
)
SELECT
    request_id,
    r.category_id AS old_category_id,
    coalesce(c.new_id, r.category_id) AS category_id,
    r.location_id AS old_location_id,
    coalesce(l.new_id, r.location_id) AS location_id
FROM service_request AS r
LEFT JOIN categories AS c ON c.old_id = r.category_id
LEFT JOIN locations AS l ON l.old_id = r.location_id
WHERE c.new_id <> c.old_id OR l.new_id <> l.old_id
