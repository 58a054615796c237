WITH $arrived
SELECT
    arrived_at::DATE AS arrival_date,
    count(*) AS arrivals,
    count(*) FILTER (lacks_required) AS missing_required,
    count(*) FILTER (bad_key) AS invalid_keys,
    count(*) FILTER (bad_created OR bad_closed) AS invalid_dates,
    count(*) FILTER (bad_latitude OR bad_longitude) AS invalid_coordinates,
    count(*) FILTER (created_at < arrived_at - INTERVAL 24 HOURS) AS late_rows
FROM parsed
GROUP BY ALL
