WITH marked AS (
    SELECT
        service_request.*,
        created_date > lag(created_date) OVER in_order + INTERVAL 24 HOURS AS after_gap
    FROM service_request JOIN incident_location USING (location_id)
    WHERE trim(incident_address, ' ') <> ''
    WINDOW in_order AS (PARTITION BY location_id, category_id ORDER BY created_date, request_id)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER in_order AS episode
    FROM marked
    WINDOW in_order AS (PARTITION BY location_id, category_id ORDER BY created_date, request_id)
)
SELECT
    first(request_id ORDER BY created_date, request_id) AS first_request_id,
    location_id,
    category_id,
    count(*) AS total_requests,
    min(created_date) AS first_created_date,
    max(created_date) AS last_created_date
FROM numbered
GROUP BY location_id, category_id, episode
HAVING total_requests > 1
