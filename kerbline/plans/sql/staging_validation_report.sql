WITH $staged,
$cells
SELECT
    count(*) AS staging_rows,
    (SELECT count(*) FROM (SELECT 1 FROM parsed GROUP BY source_key HAVING count(*) > 1))
        AS duplicate_id_groups,
    count(*) FILTER (NOT regexp_full_match(source_key, '[0-9]+')) AS nondigit_ids,
    max(length(source_key))::INT AS max_id_length,
    count(*) FILTER (coalesce(trim(unique_key, ' '), '') = '') AS missing_unique_key,
    count(*) FILTER (coalesce(trim(agency, ' '), '') = '') AS missing_agency,
    count(*) FILTER (coalesce(trim(agency_name, ' '), '') = '') AS missing_agency_name,
    count(*) FILTER (coalesce(trim(problem, ' '), '') = '') AS missing_problem,
    count(*) FILTER (coalesce(trim(created_date, ' '), '') = '') AS missing_created_date,
    count(*) FILTER (coalesce(trim(closed_date, ' '), '') = '') AS missing_closed_date,
    count(*) FILTER (latitude_state = 'missing') AS missing_latitude,
    count(*) FILTER (longitude_state = 'missing') AS missing_longitude,
    (
        SELECT count(*)
        FROM cells JOIN limits USING (column_name)
        WHERE column_name <> 'resolution_description' AND length(trim(cell, ' ')) > length_limit
    ) AS overlong_values,
    count(*) FILTER (NOT created_in_form) AS invalid_created_format,
    count(*) FILTER (NOT closed_in_form AND trim(closed_date, ' ') <> '') AS invalid_closed_format,
    count(*) FILTER (created_at IS NULL) AS invalid_created_calendar,
    count(*) FILTER (bad_closed) AS invalid_closed_calendar,
    count(*) FILTER (bad_latitude) AS invalid_latitude,
    count(*) FILTER (bad_longitude) AS invalid_longitude,
    max(strlen(resolution_description))::INT AS max_resolution_bytes
FROM parsed
