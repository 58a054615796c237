WITH
$borough_totals
SELECT
    *,
    (
        SELECT count(*)
        FROM borough_totals
        WHERE borough = this.borough AND total_requests >= this.total_requests
    ) AS rank_in_borough
FROM borough_totals AS this
WHERE rank_in_borough <= 3
ORDER BY borough, rank_in_borough, problem
