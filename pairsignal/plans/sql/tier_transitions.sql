-- uses: score_history
WITH tiers AS (
    SELECT event_date, pair_id, 1 + (risk >= 0.15)::INT + (risk >= 0.35)::INT + (risk > 0.65)::INT AS tier
    FROM score_history
),
moves AS (
    SELECT earlier.pair_id, earlier.tier AS from_tier, later.tier AS to_tier
    FROM tiers AS earlier
    JOIN tiers AS later ON later.pair_id = earlier.pair_id AND later.event_date = earlier.event_date + 7
)
SELECT from_tier, to_tier, count(pair_id) AS n_moves, count(DISTINCT pair_id) AS n_pairs,
       count(pair_id) / nullif(sum(count(pair_id)) OVER (PARTITION BY from_tier), 0) AS share
FROM (SELECT *, unnest([1, 2, 3, 4]) AS to_tier FROM (SELECT unnest([1, 2, 3, 4]) AS from_tier))
LEFT JOIN moves USING (from_tier, to_tier)
GROUP BY from_tier, to_tier
