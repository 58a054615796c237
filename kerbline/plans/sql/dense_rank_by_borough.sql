WITH
$borough_totals
SELECT
    *,
    (
        SELECT 1 + count(DISTINCT total_requests)
        FROM borough_totals
        WHERE borough = this.borough AND total_requests > this.total_requests
    )::INT AS complaint_rank
FROM borough_totals AS this
WHERE complaint_rank <= 3
