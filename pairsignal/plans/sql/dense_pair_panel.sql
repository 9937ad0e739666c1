-- uses: daily_pair_rollup
WITH calendar AS (
    SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) AS days FROM daily_pair_rollup
),
pair_days AS (
    SELECT unnest((SELECT days FROM calendar))::DATE AS event_date, pair_id
    FROM (SELECT DISTINCT pair_id FROM daily_pair_rollup)
)
SELECT event_date, pair_id,
       coalesce(n_events, 0) AS n_events,
       coalesce(n_conflict, 0) AS n_conflict,
       coalesce(avg_impact, 0) AS avg_impact,
       coalesce(avg_tone, 0) AS avg_tone,
       coalesce(n_mentions, 0) AS n_mentions
FROM pair_days LEFT JOIN daily_pair_rollup USING (event_date, pair_id)
