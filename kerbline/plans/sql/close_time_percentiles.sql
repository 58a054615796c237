WITH $requests,
durations AS (
    SELECT min(problem) AS spelling, count(*) AS n, list(minutes ORDER BY minutes) AS sorted
    FROM requests JOIN problem_category USING (category_id)
    WHERE minutes IS NOT NULL
    GROUP BY upper(strip_accents(rtrim(problem, ' ')))
)
SELECT
    spelling AS problem,
    n AS closed_requests,
    sorted[ceil(n * 50 / 100)::BIGINT] AS p50_minutes,
    sorted[ceil(n * 90 / 100)::BIGINT] AS p90_minutes,
    sorted[ceil(n * 99 / 100)::BIGINT] AS p99_minutes
FROM durations
