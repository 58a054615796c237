SELECT
    category_id AS first_category_id,
    problem,
    problem_detail,
    count(*) OVER same_category AS duplicate_count
FROM problem_category
WINDOW same_category AS (
    PARTITION BY [upper(strip_accents(rtrim(x, ' '))) FOR x IN [problem, problem_detail]]
)
QUALIFY duplicate_count > 1 AND category_id = min(category_id) OVER same_category
ORDER BY duplicate_count DESC, category_id
LIMIT 10
