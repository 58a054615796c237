WITH $staged,
used AS (
    SELECT
        request_id,
        upper(strip_accents(trim(agency, ' '))) AS agency_code,
        date_diff('month', min(created_at) OVER (), created_at) AS month
    FROM parsed
    WHERE request_id IS NOT NULL AND created_at IS NOT NULL AND agency_code <> ''
),
calendar AS (
    SELECT agency_code, unnest(generate_series(0, (SELECT max(month) FROM used))) AS month
    FROM (SELECT DISTINCT agency_code FROM used)
),
volumes AS (
    SELECT agency_code, month, count(DISTINCT request_id) AS volume
    FROM calendar LEFT JOIN used USING (agency_code, month)
    GROUP BY ALL
)
SELECT
    agency_code,
    count(*)::INT AS fitted_months,
    sum(volume)::BIGINT AS total_requests,
    if(fitted_months = 1, 0, regr_slope(volume, month)) AS slope,
    avg(volume) - slope * avg(month) AS intercept,
    intercept + slope * fitted_months AS next_month_forecast
FROM volumes
GROUP BY agency_code
