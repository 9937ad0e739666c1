-- uses: model_scores, build_earlier_feature_table
SELECT (row_number() OVER (ORDER BY scores.risk DESC, pair_id))::INT AS risk_rank,
       event_date AS as_of,
       pair_id,
       printf('%.1f /day', round_even(round(conflict_mean_30d * 10, 9), 0) / 10) AS baseline,
       printf('%.1f%%', scores.risk * 100) AS risk,
       avg_tone, impact_mean_3d,
       scores.risk > 0.2 AS is_alert
FROM model_scores AS scores JOIN build_earlier_feature_table USING (event_date, pair_id)
WHERE model_name = 'earlier' AND event_date = (SELECT max(event_date) FROM build_earlier_feature_table)
QUALIFY risk_rank <= 20
