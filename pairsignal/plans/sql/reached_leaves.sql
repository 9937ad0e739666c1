-- uses: model_inputs
WITH RECURSIVE walk AS (
    SELECT row_id, node_id FROM model_inputs JOIN model_nodes USING (model_name) WHERE node_depth = 0
    UNION ALL
    SELECT row_id, if(inputs[feature_no + 1] <= threshold, left_id, right_id)
    FROM walk JOIN model_nodes USING (node_id) JOIN model_inputs USING (row_id)
    WHERE feature_no >= 0
)
SELECT row_id, tree_no, leaf_value FROM walk JOIN model_nodes USING (node_id) WHERE feature_no < 0
