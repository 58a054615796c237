WITH channels AS (
    SELECT coalesce(nullif(trim(submission_channel, ' '), ''), 'Unknown') AS channel
    FROM service_request
),
totals AS (
    SELECT min(channel) AS submission_channel, count(*) AS n, sum(count(*)) OVER () AS everything
    FROM channels
    GROUP BY upper(strip_accents(channel))
)
SELECT
    submission_channel,
    n AS total_requests,
    ((20000 * n + everything) // (2 * everything)) / 100 AS pct_of_all_requests
FROM totals
ORDER BY total_requests DESC, submission_channel
