$placed,
borough_totals AS (
    SELECT borough, min(problem) AS problem, count(*) AS total_requests
    FROM service_request JOIN placed USING (location_id) JOIN problem_category USING (category_id)
    WHERE borough IS NOT NULL
    GROUP BY borough, upper(strip_accents(rtrim(problem_category.problem, ' ')))
)
