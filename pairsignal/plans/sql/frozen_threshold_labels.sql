-- uses: escalation_labels
WITH frozen AS (
    SELECT *,
           (SELECT quantile_cont(baseline, 0.5) FROM escalation_labels WHERE event_date <= '2024-03-31') AS alpha,
           (SELECT quantile_cont(baseline, 0.75) FROM escalation_labels WHERE event_date <= '2024-03-31') AS v_critical
    FROM escalation_labels
)
SELECT event_date, pair_id, alpha, v_critical,
       CASE WHEN label IS NOT NULL THEN (
           if(baseline + alpha = 0, future_volume > 0, (future_volume - baseline) / (baseline + alpha) - 0.4 > 1e-9)
           OR (future_volume - v_critical >= -1e-9 AND future_tone + 4 <= 1e-9)
       )::INT END AS frozen_label,
       label,
       coalesce(frozen_label <> label, false) AS changed
FROM frozen
WHERE alpha IS NOT NULL
