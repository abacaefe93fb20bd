-- Deliveries, distinct updates and late updates per competition and hour.
SELECT competition_code, date_trunc('hour', updated_at) AS window_start, count(*) AS deliveries,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (received_at > updated_at + INTERVAL 10 MINUTE)
           AS late_updates,
       max(received_at) AS last_received_at
FROM match_updates
GROUP BY ALL
