raw AS (FROM request_feed),
$parsed
