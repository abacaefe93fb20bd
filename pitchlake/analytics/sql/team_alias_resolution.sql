-- Every team name mapped to the usual name of its club.
WITH shown AS (
    SELECT team, logo, {{folded_name}} AS folded, count(*) AS times
    FROM {{team_appearances}}
    GROUP BY ALL),
links AS (
    SELECT one.team, two.team AS other FROM shown AS one JOIN shown AS two USING (folded)
    UNION
    SELECT one.team, two.team FROM shown AS one JOIN shown AS two USING (logo)),
names AS (SELECT team, sum(times)::BIGINT AS appearances FROM shown GROUP BY team)
SELECT team, first_value(team) OVER (club ORDER BY appearances DESC, team) AS canonical_name,
       count(*) OVER club AS club_names, appearances
FROM names JOIN {{least_linked_name}} USING (team)
WINDOW club AS (PARTITION BY least_name)
