WITH $imported
SELECT * FROM imported
