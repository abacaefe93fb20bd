-- For each team in the relation links, the least name that it reaches. Links run both ways.
WITH RECURSIVE reached(team, least_name) USING KEY (team) AS (
    SELECT DISTINCT team, team FROM links
    UNION ALL
    SELECT links.other, min(reached.least_name)
    FROM reached
    JOIN links ON links.team = reached.team
    JOIN recurring.reached AS so_far ON so_far.team = links.other
    WHERE reached.least_name < so_far.least_name
    GROUP BY links.other)
FROM reached
