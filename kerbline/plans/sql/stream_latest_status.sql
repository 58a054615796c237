WITH $arrived
SELECT
    request_id,
    nullif(trim(status, ' '), '') AS status,
    closed_at AS closed_date,
    arrived_at,
    arrival_id
FROM parsed
WHERE request_id IS NOT NULL AND NOT bad_closed
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY arrived_at DESC, arrival_id DESC) = 1
