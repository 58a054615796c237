WITH $problem_totals
SELECT
    spelling AS problem,
    n AS total_requests,
    (SELECT 1 + count(DISTINCT n) FROM problem_totals WHERE n > this.n)::INT AS complaint_rank
FROM problem_totals AS this
ORDER BY complaint_rank, problem_key
LIMIT 5
