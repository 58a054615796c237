WITH $staged,
single AS (FROM parsed QUALIFY count(*) OVER (PARTITION BY request_id) = 1)
SELECT
    request_id,
    nullif(upper(strip_accents(trim(r.agency_code, ' '))), '')
        IS DISTINCT FROM nullif(upper(strip_accents(trim(s.agency, ' '))), '') AS agency_changed,
    nullif(upper(strip_accents(trim(r.status, ' '))), '')
        IS DISTINCT FROM nullif(upper(strip_accents(trim(s.status, ' '))), '') AS status_changed,
    nullif(upper(strip_accents(trim(r.submission_channel, ' '))), '')
        IS DISTINCT FROM nullif(upper(strip_accents(trim(s.channel_type, ' '))), '')
        AS channel_changed,
    NOT bad_closed AND r.closed_date IS DISTINCT FROM closed_at AS closed_changed,
    nullif(trim(r.status, ' '), '') AS stored_status,
    nullif(trim(s.status, ' '), '') AS staged_status,
    r.closed_date AS stored_closed_date,
    closed_at AS staged_closed_date
FROM service_request AS r JOIN single AS s USING (request_id)
WHERE agency_changed OR status_changed OR channel_changed OR closed_changed
