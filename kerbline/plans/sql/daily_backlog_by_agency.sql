WITH $requests,
spans AS (
    SELECT agency_code, created_date::DATE AS opened, closed_date::DATE AS closed
    FROM handled
    WHERE minutes IS NOT NULL
),
days (agency_code, activity_date) AS (
    SELECT agency_code, opened FROM spans UNION SELECT agency_code, closed FROM spans
)
SELECT
    agency_code,
    activity_date,
    count(*) FILTER (opened = activity_date) AS opened_requests,
    count(*) FILTER (closed = activity_date) AS closed_requests,
    count(*) FILTER (closed > activity_date) AS backlog
FROM days JOIN spans USING (agency_code)
WHERE activity_date BETWEEN opened AND closed
GROUP BY ALL
