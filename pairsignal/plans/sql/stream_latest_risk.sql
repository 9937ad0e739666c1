-- uses: threat_tiers, build_feature_table
SELECT pair_id, as_of, n_events, events_7d, tone_mean_7d, baseline, risk, risk > 0.25 AS is_alert
FROM threat_tiers JOIN build_feature_table USING (pair_id)
WHERE event_date = as_of
