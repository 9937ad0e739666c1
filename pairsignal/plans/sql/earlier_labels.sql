-- uses: own_span_panel
SELECT * EXCLUDE (is_labelled),
       ((future_volume - 7 * conflict_mean_30d) / (7 * conflict_mean_30d + 35) - 0.4 > 1e-9)::INT AS is_breakout,
       (future_tone - tone_mean_30d + 1.5 < -1e-9 AND future_tone + 5 < -1e-9 AND future_volume >= 25)::INT AS is_crash,
       CASE WHEN is_labelled THEN greatest(is_breakout, is_crash) END AS label
FROM (
    SELECT event_date, pair_id,
           avg(n_conflict) OVER last_month AS conflict_mean_30d,
           avg(avg_tone) OVER last_month AS tone_mean_30d,
           coalesce(sum(n_conflict) OVER next_week, 0)::BIGINT AS future_volume,
           coalesce(avg(avg_tone) OVER next_week, 0) AS future_tone,
           event_date < max(event_date) OVER () - 7 AS is_labelled
    FROM own_span_panel
    WINDOW last_month AS (PARTITION BY pair_id ORDER BY event_date ROWS 29 PRECEDING),
           next_week AS (PARTITION BY pair_id ORDER BY event_date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
)
