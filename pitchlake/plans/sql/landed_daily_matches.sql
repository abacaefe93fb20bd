-- The entry that each day's run keeps for each match, with its league.
SELECT * FROM {{landed_entries}} LEFT JOIN leagues ON competition_code = code
WHERE match_id IS NOT NULL AND match_day = stamp::DATE
QUALIFY row_number() OVER (
    PARTITION BY match_day, match_id
    ORDER BY stamp DESC, source_file DESC, envelope_position DESC, position DESC) = 1
