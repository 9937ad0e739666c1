-- uses: threat_tiers, build_feature_table
SELECT risk_rank::INT AS risk_rank, as_of, pair_id,
       printf('%.1f /week', round_even(round(baseline * 10, 9), 0) / 10) AS baseline,
       printf('%.1f%%', risk * 100) AS risk,
       round_even(round(tone_mean_7d * 100, 9), 0) / 100 AS tone_mean_7d,
       n_events
FROM threat_tiers JOIN build_feature_table USING (pair_id)
WHERE event_date = as_of AND risk_rank <= 20
