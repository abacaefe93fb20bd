-- The groups of teams connected by fixtures, within which ratings can be compared.
WITH links AS (SELECT DISTINCT team, opponent AS other FROM {{team_appearances}})
SELECT team, least_name AS network, count(*) OVER (PARTITION BY least_name) AS network_size,
       count(*) FILTER (other != team) AS opponents
FROM {{least_linked_name}} JOIN links USING (team)
GROUP BY team, least_name
