-- uses: model_inputs, reached_leaves
SELECT model_name, event_date, pair_id, base_margin + leaves AS margin, 1 / (1 + exp(-margin)) AS risk, label
FROM model_inputs
JOIN (SELECT row_id, sum(leaf_value ORDER BY tree_no) AS leaves FROM reached_leaves GROUP BY row_id) USING (row_id)
