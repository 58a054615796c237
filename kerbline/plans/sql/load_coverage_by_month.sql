WITH $staged,
keys AS (
    SELECT
        date_trunc('month', min(created_at))::DATE AS request_month,
        request_id IN (SELECT request_id FROM service_request) AS is_loaded
    FROM parsed
    WHERE request_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY request_id
)
SELECT
    request_month,
    count(*) AS staged_requests,
    count(*) FILTER (is_loaded) AS loaded_requests,
    100 * loaded_requests / staged_requests AS pct_loaded
FROM keys
GROUP BY request_month
