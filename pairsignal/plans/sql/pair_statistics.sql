-- uses: escalation_labels
SELECT pair_id, count(*) AS pair_days, avg(label) AS pair_rate
FROM escalation_labels
WHERE label IS NOT NULL
GROUP BY pair_id
