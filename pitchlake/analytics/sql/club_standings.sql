-- The league tables with each club on one line, whatever names it has played under.
WITH clubs AS {{team_alias_resolution}},
renamed AS (
    SELECT stored.* REPLACE (home.canonical_name AS home_team, away.canonical_name AS away_team)
    FROM silver_matches AS stored
    JOIN clubs AS home ON home.team = stored.home_team
    JOIN clubs AS away ON away.team = stored.away_team)
FROM (WITH silver_matches AS (FROM renamed) FROM {{league_standings}})
