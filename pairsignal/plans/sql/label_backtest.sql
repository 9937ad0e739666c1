-- uses: escalation_labels, earlier_labels, anomaly_labels
WITH flags AS (
    SELECT pair_id, 'anomaly' AS label_rule, label, label AS flag FROM anomaly_labels
    UNION ALL SELECT pair_id, 'earlier', label, label FROM earlier_labels
    UNION ALL SELECT pair_id, 'breakout', label, is_breakout FROM escalation_labels
    UNION ALL SELECT pair_id, 'hostility', label, is_hostile FROM escalation_labels
    UNION ALL SELECT pair_id, 'current', label, label FROM escalation_labels
)
SELECT pair_id, label_rule,
       count(label) AS labelled_days,
       count(label) FILTER (flag = 1) AS flagged_days,
       avg(flag) FILTER (label IS NOT NULL) AS flagged_share,
       mean_baseline
FROM flags JOIN (SELECT pair_id, avg(baseline) AS mean_baseline FROM escalation_labels GROUP BY pair_id) USING (pair_id)
GROUP BY pair_id, label_rule, mean_baseline
