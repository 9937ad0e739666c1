-- uses: escalation_labels
SELECT today.event_date, pair_id,
       count(other.label) FILTER (other.event_date <= today.event_date - 8) AS pair_days,
       coalesce(avg(other.label) FILTER (other.event_date <= today.event_date - 8), 0) AS pair_rate,
       coalesce(avg(other.label), 0) AS full_rate
FROM escalation_labels AS today JOIN escalation_labels AS other USING (pair_id)
GROUP BY today.event_date, pair_id
