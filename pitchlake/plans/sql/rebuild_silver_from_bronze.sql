-- Create silver from bronze alone, and return it.
WITH incoming AS (FROM {{expected_matches}} LEFT JOIN leagues ON competition_code = code)
FROM {{incoming_rows}}
