-- uses: threat_tiers, clean_events
SELECT actor, count(*) AS n_pairs, count(*) FILTER (risk > 0.25) AS n_alerts, sum(risk) AS expected_escalations,
       arg_min(pair_id, risk_rank) AS top_pair, max(risk) AS top_risk
FROM threat_tiers JOIN (SELECT DISTINCT pair_id, unnest([actor1, actor2]) AS actor FROM clean_events) USING (pair_id)
GROUP BY actor
