-- uses: score_history, escalation_episodes
WITH days AS (
    SELECT *, min(event_date) FILTER (risk > 0.25) OVER (PARTITION BY pair_id, quiet_days) AS run_start
    FROM (
        SELECT *, count(*) FILTER (risk <= 0.25) OVER (PARTITION BY pair_id ORDER BY event_date) AS quiet_days
        FROM score_history
    )
)
SELECT pair_id, start_date, end_date,
       arg_min(run_start, event_date) FILTER (risk > 0.25) AS alert_since,
       (start_date - alert_since)::INT AS lead_days,
       coalesce(['late', 'on_time', 'early'][sign(lead_days) + 2], 'missed') AS outcome,
       max(risk) AS peak_risk
FROM escalation_episodes JOIN days USING (pair_id)
WHERE event_date BETWEEN start_date AND end_date
GROUP BY pair_id, start_date, end_date
