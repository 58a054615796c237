WITH $arrived
SELECT
    created_at::DATE AS request_date,
    upper(strip_accents(trim(agency, ' '))) AS agency_code,
    count(DISTINCT request_id) AS total_requests
FROM parsed
WHERE request_id IS NOT NULL AND created_at IS NOT NULL AND agency_code <> ''
GROUP BY ALL
