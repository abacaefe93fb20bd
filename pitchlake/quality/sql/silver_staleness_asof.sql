-- How far each stored match is behind the provider.
SELECT held.match_id, held.status AS stored_status,
       last(update_id ORDER BY recency) FILTER (updated_at <= ingestion_ts) AS asof_update_id,
       last(sent.status ORDER BY recency) FILTER (updated_at <= ingestion_ts) AS asof_status,
       count(*) FILTER (updated_at > ingestion_ts) AS newer_updates,
       max(epoch_us(updated_at) - epoch_us(ingestion_ts)) FILTER (updated_at > ingestion_ts)
           // 1000000 AS behind_seconds
FROM silver_matches AS held LEFT JOIN {{typed_updates}} AS sent USING (match_id)
GROUP BY held.match_id, held.status
