-- Carry the provider's responses through an empty lake, and return gold.
WITH wrapped AS (
    SELECT *, '[{"matches": ' || listed || '}]' AS body FROM {{answered_requests}}),
envelopes AS (
    SELECT file_path AS source_file, feed, competition_code, {{body_envelopes}}[1].matches AS matches
    FROM wrapped
    WHERE {{is_envelope_array}}
    QUALIFY row_number() OVER (
        PARTITION BY file_path, competition_code ORDER BY response_id DESC) = 1),
counted AS (
    SELECT * FROM {{typed_entries}} JOIN leagues ON competition_code = code
    WHERE match_id IS NOT NULL AND match_day = stamp::DATE
    QUALIFY row_number() OVER (
        PARTITION BY match_day, match_id
        ORDER BY stamp DESC, feed DESC, competition_code DESC, position DESC) = 1)
FROM {{gold_figures}}
