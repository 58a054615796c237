WITH $staged
SELECT
    'created_date' AS column_name,
    count(*) FILTER (coalesce(trim(created_date, ' '), '') = '') AS missing_values,
    count(*) FILTER (NOT created_in_form) AS invalid_format,
    count(*) FILTER (created_at IS NULL) AS invalid_calendar,
    min(created_at) AS earliest,
    max(created_at) AS latest
FROM parsed
UNION ALL
SELECT
    'closed_date',
    count(*) FILTER (coalesce(trim(closed_date, ' '), '') = ''),
    count(*) FILTER (NOT closed_in_form AND trim(closed_date, ' ') <> ''),
    count(*) FILTER (bad_closed),
    min(closed_at),
    max(closed_at)
FROM parsed
