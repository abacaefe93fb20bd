-- Keep one id of every fixture in a sandbox's silver, and return the corrected gold.
WITH surplus AS (
    SELECT match_id
    FROM {{duplicate_fixtures}} JOIN silver_matches USING (match_id)
    QUALIFY row_number() OVER (
        PARTITION BY kept_match_id
        ORDER BY (status = 'FINISHED' AND score_home + score_away IS NOT NULL) IS TRUE DESC,
                 ingestion_ts DESC, match_id) > 1),
counted AS (FROM {{dated_matches}} WHERE match_id NOT IN (FROM surplus))
FROM {{gold_figures}}
