SELECT
    upper(strip_accents(trim(agency_code, ' '))) AS agency_code,
    coalesce(nullif(upper(strip_accents(trim(status, ' '))), ''), 'UNKNOWN') AS status,
    CASE
        WHEN closed_date IS NULL THEN 'missing_close'
        WHEN closed_date = created_date THEN 'zero_duration'
        WHEN closed_date < created_date THEN 'closed_before_created'
    END AS anomaly,
    count(*) AS total_requests,
    min(created_date) AS first_created_date,
    max(created_date) AS last_created_date,
    max(date_sub('second', closed_date, created_date)) FILTER (closed_date < created_date)
        AS max_seconds_early
FROM service_request
WHERE anomaly IS NOT NULL
GROUP BY 1, 2, 3
