-- uses: threat_tiers, clean_events
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY pair_id, event_id) AS n_rows
    FROM clean_events JOIN threat_tiers USING (pair_id)
    WHERE risk > 0.25 AND is_conflict = 1 AND event_date > as_of - 7
    QUALIFY row_number() OVER (PARTITION BY pair_id, event_id ORDER BY published_at DESC) = 1
)
SELECT pair_id, risk, row_number() OVER (PARTITION BY pair_id ORDER BY mentions DESC, event_id) AS evidence_rank,
       event_id, event_date, actor1, actor2, mentions, tone, source_url, n_rows
FROM latest JOIN (SELECT DISTINCT event_id, published_at, source_url FROM news_events) USING (event_id, published_at)
