WITH $imported,
raw AS (FROM imported),
$parsed,
$named,
loaded AS (
    SELECT
        *,
        if(closed_at >= created_at, date_sub('minute', created_at, closed_at), NULL) AS minutes
    FROM named
    WHERE reasons = ''
    QUALIFY count(DISTINCT name_key) OVER (PARTITION BY code_key) = 1
)
SELECT
    code_key AS agency_code,
    coalesce(nullif(upper(strip_accents(trim(borough, ' '))), ''), 'UNKNOWN') AS borough,
    count(*) AS total_requests,
    count(DISTINCT [
        coalesce(upper(strip_accents(trim(x, ' '))), '') FOR x IN [problem, problem_detail]
    ]) AS categories,
    count(minutes) AS closed_requests,
    avg(minutes) / 60 AS avg_hours_to_close
FROM loaded
GROUP BY 1, 2
