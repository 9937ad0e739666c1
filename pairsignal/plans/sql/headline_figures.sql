-- uses: threat_tiers
SELECT max(as_of) AS as_of, count(*) AS n_pairs, count(*) FILTER (risk > 0.25) AS n_alerts,
       arg_min(pair_id, risk_rank) AS top_pair, max(risk) AS top_risk
FROM threat_tiers
