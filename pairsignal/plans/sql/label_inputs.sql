-- uses: dense_pair_panel
SELECT event_date, pair_id,
       7 * avg(n_conflict) OVER (pair_days ROWS 29 PRECEDING) AS baseline,
       coalesce(sum(n_conflict) OVER (pair_days ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING), 0)::BIGINT AS future_volume,
       coalesce(avg(avg_tone) OVER (pair_days ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING), 0) AS future_tone,
       event_date < max(event_date) OVER () - 7 AS is_labelled
FROM dense_pair_panel
WINDOW pair_days AS (PARTITION BY pair_id ORDER BY event_date)
