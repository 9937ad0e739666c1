-- uses: label_inputs, label_thresholds
SELECT event_date, pair_id, baseline, future_volume, future_tone,
       if(baseline + alpha = 0, future_volume > 0, (future_volume - baseline) / (baseline + alpha) - 0.4 > 1e-9)::INT
           AS is_breakout,
       (future_volume - v_critical >= -1e-9 AND future_tone + 4 <= 1e-9)::INT AS is_hostile,
       CASE WHEN is_labelled THEN greatest(is_breakout, is_hostile) END AS label
FROM (
    SELECT *, (SELECT alpha FROM label_thresholds) AS alpha, (SELECT v_critical FROM label_thresholds) AS v_critical
    FROM label_inputs
)
