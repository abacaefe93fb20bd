-- Each team's last five outcomes and days of rest going into every result.
SELECT team, match_id, outcome, coalesce(string_agg(outcome, '') OVER last_five, '') AS form,
       coalesce(sum(earned) OVER last_five, 0)::INTEGER AS form_points,
       (match_day - lag(match_day) OVER (PARTITION BY team ORDER BY number))::INTEGER AS rest_days
FROM {{team_results}}
WINDOW last_five AS (PARTITION BY team ORDER BY number ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
