WITH candidates (number, determinant, dependent) AS (
    VALUES
        (1, 'agency', 'agency_name'), (2, 'problem', 'problem_detail'), (3, 'problem', 'agency'),
        (4, 'incident_zip', 'borough'), (5, 'incident_zip', 'city'),
        (6, 'incident_address', 'incident_zip')
),
pairs AS (
    SELECT
        unnest([1, 2, 3, 4, 5, 6]) AS number,
        unnest([agency, problem, problem, incident_zip, incident_zip, incident_address]) AS x,
        unnest([agency_name, problem_detail, agency, borough, city, incident_zip]) AS y
    FROM staging_request
),
counted AS (
    SELECT number, upper(strip_accents(trim(x, ' '))) AS x_key, count(*) AS n
    FROM pairs
    WHERE trim(x, ' ') <> '' AND trim(y, ' ') <> ''
    GROUP BY 1, 2, upper(strip_accents(trim(y, ' ')))
),
determinants AS (
    SELECT number, x_key, count(*) AS dependents, sum(n) - max(n) AS minority
    FROM counted
    GROUP BY ALL
)
SELECT
    determinant,
    dependent,
    count(x_key) AS determinant_values,
    count(*) FILTER (dependents > 1) AS violating_values,
    coalesce(sum(minority), 0)::BIGINT AS minority_rows,
    violating_values = 0 AS holds
FROM candidates LEFT JOIN determinants USING (number)
GROUP BY determinant, dependent
