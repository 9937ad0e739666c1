-- uses: live_features, score_history
WITH RECURSIVE inputs AS (
    SELECT event_date, pair_id, map(list(feature), list(amount::DOUBLE)) AS known
    FROM (
        UNPIVOT (FROM live_features LEFT JOIN (FROM model_pair_stats WHERE model_name = 'current') USING (pair_id))
        ON COLUMNS(* EXCLUDE (model_name, event_date, pair_id)) INTO NAME feature VALUE amount
    )
    GROUP BY event_date, pair_id
),
nodes AS (FROM model_nodes JOIN model_bundles USING (model_name) WHERE model_name = 'current'),
walk AS (
    SELECT event_date, pair_id, node_id FROM inputs, nodes WHERE node_depth = 0
    UNION ALL
    SELECT event_date, pair_id, if(coalesce(known[feature_names[feature_no + 1]], 0) <= threshold, left_id, right_id)
    FROM walk JOIN nodes USING (node_id) JOIN inputs USING (event_date, pair_id)
    WHERE feature_no >= 0
),
live AS (
    SELECT event_date, pair_id, 1 / (1 + exp(-(max(base_margin) + sum(leaf_value ORDER BY tree_no)))) AS live_risk
    FROM walk JOIN nodes USING (node_id)
    WHERE feature_no < 0
    GROUP BY event_date, pair_id
)
SELECT event_date AS as_of, pair_id, live_risk,
       row_number() OVER (PARTITION BY event_date ORDER BY live_risk DESC, pair_id) AS live_rank,
       risk AS final_risk, label,
       CASE WHEN live_risk > 0.25 AND risk > 0.25 THEN 'both' WHEN live_risk > 0.25 THEN 'live_only'
            WHEN risk > 0.25 THEN 'final_only' ELSE 'neither' END AS alert_state
FROM live JOIN score_history USING (event_date, pair_id)
