WITH $problem_totals
SELECT spelling AS problem, n AS total_requests
FROM problem_totals
ORDER BY n DESC, problem_key
LIMIT 10
