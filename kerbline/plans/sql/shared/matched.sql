$staged,
-- Each staged row of an unstored request with the ids of all stored rows that it matches.
stored_categories AS (
    SELECT
        [upper(strip_accents(rtrim(x, ' '))) FOR x IN [problem, problem_detail]] AS texts,
        list(category_id) AS category_ids
    FROM problem_category
    GROUP BY ALL
),
stored_locations AS (
    SELECT
        [
            upper(strip_accents(rtrim(x, ' ')))
            FOR x IN [incident_address, city, borough, incident_zip]
        ] AS texts,
        latitude,
        longitude,
        list(location_id) AS location_ids
    FROM incident_location
    GROUP BY ALL
),
matched AS (
    SELECT request_id, category_ids, location_ids
    FROM (
        SELECT
            *,
            [nullif(upper(strip_accents(trim(x, ' '))), '') FOR x IN [problem, problem_detail]]
                AS category,
            [
                nullif(upper(strip_accents(trim(x, ' '))), '')
                FOR x IN [incident_address, city, borough, incident_zip]
            ] AS place
        FROM parsed
        WHERE request_id IS NOT NULL
    ) AS new
    ANTI JOIN service_request USING (request_id)
    LEFT JOIN stored_categories AS c ON c.texts IS NOT DISTINCT FROM category
    LEFT JOIN stored_locations AS l
        ON l.texts IS NOT DISTINCT FROM place
        AND l.latitude IS NOT DISTINCT FROM north
        AND l.longitude IS NOT DISTINCT FROM east
        AND NOT (bad_latitude OR bad_longitude)
)
