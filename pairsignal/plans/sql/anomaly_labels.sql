-- uses: dense_pair_panel, label_inputs
WITH weeks AS (
    SELECT *,
           (sum(n_conflict) OVER (PARTITION BY pair_id ORDER BY event_date ROWS 6 PRECEDING))::BIGINT AS weekly_volume
    FROM dense_pair_panel JOIN label_inputs USING (event_date, pair_id)
),
months AS (
    SELECT *,
           avg(weekly_volume) OVER last_month AS weekly_mean,
           coalesce(stddev_samp(weekly_volume) OVER last_month, 0) AS weekly_std
    FROM weeks
    WINDOW last_month AS (PARTITION BY pair_id ORDER BY event_date ROWS 29 PRECEDING)
)
SELECT event_date, pair_id, weekly_volume, weekly_mean, weekly_std, future_volume,
       CASE WHEN is_labelled THEN (future_volume - weekly_mean - 2 * weekly_std > 1e-9)::INT END AS label
FROM months
