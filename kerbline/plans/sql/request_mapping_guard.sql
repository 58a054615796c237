WITH $matched,
yields AS (SELECT coalesce(len(category_ids) * len(location_ids), 0) AS n FROM matched)
SELECT
    count(*) AS expected,
    coalesce(sum(n), 0)::BIGINT AS mapped,
    count(*) FILTER (n = 0) AS lost_rows,
    count(*) FILTER (n > 1) AS multiplied_rows,
    mapped = expected AS counts_match
FROM yields
