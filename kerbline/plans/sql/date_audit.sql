SELECT
    min(created_date) AS earliest_created_date,
    max(created_date) AS latest_created_date,
    nullif(count(*), 0) - count(closed_date) AS missing_closed_date,
    if(count(closed_date) > 0, count(*) FILTER (closed_date < created_date), NULL)
        AS closed_before_created
FROM service_request
