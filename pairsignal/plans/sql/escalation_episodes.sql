-- uses: escalation_labels
SELECT pair_id,
       min(event_date) AS start_date,
       max(event_date) AS end_date,
       count(*)::INT AS n_days,
       sum(is_breakout)::INT AS breakout_days,
       sum(is_hostile)::INT AS hostile_days,
       max(future_volume) AS peak_volume,
       first(event_date ORDER BY future_volume DESC, event_date) AS peak_date,
       max(event_date) = (SELECT max(event_date) FROM escalation_labels WHERE label IS NOT NULL) AS is_open
FROM (
    SELECT *, count(*) FILTER (label = 0) OVER (PARTITION BY pair_id ORDER BY event_date) AS calm_days_before
    FROM escalation_labels
)
WHERE label = 1
GROUP BY pair_id, calm_days_before
