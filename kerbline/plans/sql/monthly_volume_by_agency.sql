WITH $requests,
months AS (
    SELECT agency_code, date_trunc('month', created_date)::DATE AS request_month, count(*) AS n
    FROM handled
    GROUP BY ALL
)
SELECT
    agency_code,
    this.request_month,
    this.n AS total_requests,
    max(other.n) FILTER (date_diff('month', other.request_month, this.request_month) = 1)
        AS prev_month_requests,
    max(other.n) FILTER (date_diff('month', other.request_month, this.request_month) = 12)
        AS prev_year_requests,
    100 * (this.n - prev_month_requests) / prev_month_requests AS pct_change_month,
    100 * (this.n - prev_year_requests) / prev_year_requests AS pct_change_year,
    sum(other.n) FILTER (year(other.request_month) = year(this.request_month))::BIGINT
        AS year_to_date_requests
FROM months AS this JOIN months AS other USING (agency_code)
WHERE other.request_month <= this.request_month
GROUP BY 1, 2, 3
