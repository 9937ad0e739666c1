-- uses: score_history
SELECT pair_id, event_date AS as_of, risk,
       row_number() OVER (ORDER BY risk DESC, pair_id) AS risk_rank,
       1 + (risk >= 0.15)::INT + (risk >= 0.35)::INT + (risk > 0.65)::INT AS tier,
       ['background', 'simmering', 'breakout', 'saturated'][tier] AS tier_name
FROM score_history
WHERE event_date = (SELECT max(event_date) FROM score_history)
