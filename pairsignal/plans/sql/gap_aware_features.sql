-- uses: dense_pair_panel, daily_pair_rollup
WITH earlier_days AS (
    SELECT today.event_date, today.pair_id, (today.event_date - past.event_date)::INT AS age,
           past.avg_tone, past.avg_impact
    FROM dense_pair_panel AS today
    LEFT JOIN daily_pair_rollup AS past ON past.pair_id = today.pair_id AND past.event_date <= today.event_date
)
SELECT event_date, pair_id,
       (count(*) FILTER (age < 7))::INT AS active_days_7d,
       avg(avg_tone) FILTER (age < 7) AS tone_mean_7d,
       avg(avg_impact) FILTER (age < 7) AS impact_mean_7d,
       if(active_days_7d = 1, 0, stddev_samp(avg_tone) FILTER (age < 7)) AS tone_std_7d,
       max(avg_impact) FILTER (age = 0) - arg_min(avg_impact, age) FILTER (age > 0) AS impact_delta,
       min(age) AS idle_days
FROM earlier_days
GROUP BY event_date, pair_id
