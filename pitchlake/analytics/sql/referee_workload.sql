-- Each referee's appointments, and how the matches they led went.
WITH appointments AS (
    SELECT official.id AS referee_id, match_id, competition_code, score_home, score_away,
           min(official.name) AS name,
           bool_or(official.type = 'REFEREE' AND status = 'FINISHED'
                   AND score_home + score_away IS NOT NULL) AS has_led
    FROM (SELECT *, unnest(referees) AS official FROM {{last_updates}})
    WHERE official.id IS NOT NULL
    GROUP BY ALL)
SELECT referee_id, min(name) AS referee_name, count(*) AS matches,
       count(DISTINCT competition_code) AS competitions, count(*) FILTER (has_led) AS led,
       avg(score_home + score_away) FILTER (has_led) AS goals_per_match,
       avg((score_home > score_away)::INTEGER) FILTER (has_led) AS home_win_share
FROM appointments
GROUP BY referee_id
