-- uses: escalation_labels
SELECT label, count(*) AS n_rows, count(DISTINCT pair_id) AS n_pairs,
       100 * count(*) / (SELECT count(label) FROM escalation_labels) AS share_pct
FROM escalation_labels
WHERE label IS NOT NULL
GROUP BY label
