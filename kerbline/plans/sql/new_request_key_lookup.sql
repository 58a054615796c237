WITH $matched
SELECT request_id, list_min(category_ids) AS category_id, list_min(location_ids) AS location_id
FROM matched
