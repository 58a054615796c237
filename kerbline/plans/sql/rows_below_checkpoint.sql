WITH $staged,
$saved
SELECT request_id, count(*) AS staged_rows
FROM parsed ANTI JOIN service_request USING (request_id)
WHERE request_id IS NOT NULL AND source_key <= (SELECT saved_key FROM saved)
GROUP BY request_id
