SELECT DISTINCT repair.*
FROM staging_repair AS repair
ANTI JOIN staging_request AS staged ON trim(staged.unique_key, ' ') = trim(repair.unique_key, ' ')
WHERE trim(repair.unique_key, ' ') <> ''
