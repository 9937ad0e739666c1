-- uses: escalation_labels, frozen_threshold_labels
SELECT event_date, pair_id, baseline, future_volume, future_tone, frozen_label AS label
FROM escalation_labels JOIN frozen_threshold_labels USING (event_date, pair_id)
WHERE frozen_label IS NOT NULL
