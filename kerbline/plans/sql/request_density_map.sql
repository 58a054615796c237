WITH
sizes(cell_size, per_degree) AS (VALUES (0.1, 10), (0.01, 100), (0.001, 1000)),
mapped AS (
    SELECT
        cell_size::DECIMAL(4, 3) AS cell_size,
        floor(latitude * per_degree)::BIGINT AS cell_row,
        floor(longitude * per_degree)::BIGINT AS cell_column,
        location_id,
        strip_accents(upper(trim(problem, ' '))) AS problem
    FROM service_request
    JOIN incident_location USING (location_id)
    LEFT JOIN problem_category USING (category_id), sizes
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
totals AS (
    SELECT
        cell_size, cell_row, cell_column,
        count(*) AS total_requests,
        count(DISTINCT location_id) AS locations
    FROM mapped
    GROUP BY ALL
),
leaders AS (
    SELECT cell_size, cell_row, cell_column, problem, count(*) AS requests
    FROM mapped
    WHERE problem IS NOT NULL
    GROUP BY cell_size, cell_row, cell_column, problem
    QUALIFY row_number() OVER (
        PARTITION BY cell_size, cell_row, cell_column ORDER BY requests DESC, problem
    ) = 1
)
SELECT totals.*, problem AS top_problem, coalesce(requests, 0) AS top_problem_requests
FROM totals LEFT JOIN leaders USING (cell_size, cell_row, cell_column)
