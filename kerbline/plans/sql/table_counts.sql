SELECT *
FROM (
    VALUES
        ('agency', (SELECT count(*) FROM agency)),
        ('problem_category', (SELECT count(*) FROM problem_category)),
        ('incident_location', (SELECT count(*) FROM incident_location)),
        ('service_request', (SELECT count(*) FROM service_request))
) AS counts (table_name, total_rows)
