-- Every team name with its crest and main competition.
SELECT team, count(*) AS appearances, min(match_day) AS first_day, max(match_day) AS last_day,
       count(DISTINCT logo) AS crests,
       last(logo ORDER BY match_timestamp_utc, match_id, is_home) FILTER (logo IS NOT NULL) AS crest,
       first(competition_code ORDER BY in_competition DESC, competition_code) AS main_competition
FROM (SELECT *, count(competition_code) OVER (PARTITION BY team, competition_code) AS in_competition
      FROM {{team_appearances}})
GROUP BY team
