-- uses: score_history
SELECT event_date,
       count(*) AS n_pairs,
       count(*) FILTER (risk > 0.25) AS n_alerts,
       count(*) FILTER (risk > 0.25 AND risk_before <= 0.25) AS n_raised,
       count(*) FILTER (risk <= 0.25 AND risk_before > 0.25) AS n_cleared,
       first(pair_id ORDER BY risk DESC, pair_id) AS top_pair,
       max(risk) AS top_risk
FROM (SELECT *, lag(risk, 1, 0) OVER (PARTITION BY pair_id ORDER BY event_date) AS risk_before FROM score_history)
GROUP BY event_date
