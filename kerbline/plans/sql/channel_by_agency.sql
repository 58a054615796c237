WITH $requests,
totals AS (
    SELECT
        agency_code,
        coalesce(nullif(upper(strip_accents(trim(submission_channel, ' '))), ''), 'UNKNOWN')
            AS channel,
        count(*) AS n,
        sum(count(*)) OVER (PARTITION BY agency_code) AS everything
    FROM handled
    GROUP BY 1, 2
)
SELECT
    agency_code,
    channel AS submission_channel,
    n AS total_requests,
    ((20000 * n + everything) // (2 * everything)) / 100 AS pct_of_agency
FROM totals
