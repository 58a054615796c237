problem_totals AS (
    SELECT
        upper(strip_accents(rtrim(problem, ' '))) AS problem_key,
        min(problem) AS spelling,
        count(*) AS n
    FROM service_request JOIN problem_category USING (category_id)
    GROUP BY 1
)
