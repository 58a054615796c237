WITH months AS (
    SELECT month(created_date)::INT AS request_month, count(*) AS total_requests
    FROM service_request
    WHERE year(created_date) = 2020
    GROUP BY ALL
),
shifted AS (
    SELECT request_month + 1 AS request_month, total_requests AS prev_month_requests FROM months
)
SELECT
    *,
    total_requests - prev_month_requests AS month_over_month_change,
    sign(month_over_month_change) * (
        (2000 * abs(month_over_month_change) + prev_month_requests) // (2 * prev_month_requests)
    ) / 10 AS pct_change
FROM months LEFT JOIN shifted USING (request_month)
ORDER BY request_month
