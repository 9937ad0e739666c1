-- uses: model_inputs, reached_leaves
WITH stages AS (
    SELECT tree_no AS last_tree, label,
           1 / (1 + exp(-base_margin - sum(leaf_value) OVER (PARTITION BY row_id ORDER BY tree_no))) AS risk
    FROM (FROM reached_leaves UNION ALL SELECT row_id, 0, 0 FROM model_inputs) JOIN model_inputs USING (row_id)
    WHERE model_name = 'current' AND label IS NOT NULL
),
losses AS (
    SELECT last_tree, count(*) AS n_rows, avg(-ln(if(label = 1, risk, 1 - risk))) AS log_loss, avg(risk) AS mean_risk
    FROM stages
    GROUP BY last_tree
)
SELECT *,
       last_tree = (SELECT min(last_tree) FROM losses WHERE log_loss <= (SELECT min(log_loss) FROM losses) + 1e-9)
           AS is_best
FROM losses
