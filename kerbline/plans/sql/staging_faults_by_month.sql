WITH $staged,
$judged,
dated AS (
    SELECT
        date_trunc('month', created_at)::DATE AS request_month,
        count(*) OVER (PARTITION BY request_month) AS staged_rows,
        reasons
    FROM judged
)
SELECT
    request_month,
    reason,
    staged_rows,
    count(*) AS failed_rows,
    ((20000 * failed_rows + staged_rows) // (2 * staged_rows)) / 100 AS pct_failed
FROM (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM dated WHERE reasons <> '')
GROUP BY 1, 2, 3
