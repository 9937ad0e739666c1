-- uses: own_span_panel, earlier_labels
SELECT event_date, pair_id, n_events, n_conflict, avg_impact, avg_tone, n_mentions,
       (sum(n_events) OVER (pair_days ROWS 2 PRECEDING))::BIGINT AS events_3d,
       avg(avg_impact) OVER (pair_days ROWS 2 PRECEDING) AS impact_mean_3d,
       avg(avg_tone) OVER (pair_days ROWS 2 PRECEDING) AS tone_mean_3d,
       (sum(n_events) OVER (pair_days ROWS 6 PRECEDING))::BIGINT AS events_7d,
       avg(avg_impact) OVER (pair_days ROWS 6 PRECEDING) AS impact_mean_7d,
       avg(avg_tone) OVER (pair_days ROWS 6 PRECEDING) AS tone_mean_7d,
       (sum(n_events) OVER (pair_days ROWS 13 PRECEDING))::BIGINT AS events_14d,
       avg(avg_impact) OVER (pair_days ROWS 13 PRECEDING) AS impact_mean_14d,
       avg(avg_tone) OVER (pair_days ROWS 13 PRECEDING) AS tone_mean_14d,
       coalesce(avg_impact - lag(avg_impact) OVER pair_days, 0) AS impact_delta,
       coalesce(stddev_samp(avg_tone) OVER (pair_days ROWS 6 PRECEDING), 0) AS tone_std_7d,
       future_volume, future_tone, conflict_mean_30d, tone_mean_30d, label
FROM own_span_panel JOIN earlier_labels USING (event_date, pair_id)
WINDOW pair_days AS (PARTITION BY pair_id ORDER BY event_date)
