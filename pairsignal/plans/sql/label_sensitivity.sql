-- uses: escalation_labels
WITH floors AS (
    SELECT unnest([50, 75, 90]) AS volume_percentile, unnest(floors) AS v_critical, floors[1] AS alpha
    FROM (SELECT quantile_cont(baseline, [0.5, 0.75, 0.9]) AS floors FROM escalation_labels)
),
settings AS (
    SELECT *, unnest([20, 30, 40, 50, 60]) AS growth_pct FROM (SELECT *, unnest([-3, -4, -5]) AS tone_floor FROM floors)
),
flags AS (
    SELECT growth_pct, tone_floor, volume_percentile, label,
           if(baseline + alpha = 0, future_volume > 0,
              (future_volume - baseline) / (baseline + alpha) - growth_pct / 100 > 1e-9) AS breakout,
           future_volume - v_critical >= -1e-9 AND future_tone - tone_floor <= 1e-9 AS hostile
    FROM settings LEFT JOIN escalation_labels ON label IS NOT NULL
)
SELECT growth_pct, tone_floor, volume_percentile,
       count(label) AS n_labelled,
       count(*) FILTER (breakout) AS n_breakout,
       count(*) FILTER (hostile) AS n_hostile,
       count(*) FILTER (breakout OR hostile) AS n_positive,
       count(*) FILTER ((breakout OR hostile)::INT <> label) AS n_changed
FROM flags
GROUP BY growth_pct, tone_floor, volume_percentile
