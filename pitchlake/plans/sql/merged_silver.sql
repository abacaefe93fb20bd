-- Silver with the rows of the relation incoming replaced or added.
FROM {{incoming_rows}}
UNION ALL BY NAME
FROM silver_matches ANTI JOIN incoming USING (match_id)
