WITH $requests
SELECT
    agency_code,
    agency_name,
    count(minutes) AS closed_requests,
    ((sum(minutes) + 3 * closed_requests) // (6 * closed_requests)) / 10 AS avg_hours_to_close,
    ((max(minutes) + 72) // 144) / 10 AS max_days_to_close
FROM handled
GROUP BY 1, 2
HAVING closed_requests >= 1000
ORDER BY avg_hours_to_close DESC, agency_code
