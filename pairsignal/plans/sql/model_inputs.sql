-- uses: build_feature_table, build_earlier_feature_table
-- Each row of both feature tables, with the list of inputs that its design's saved model asks for.
WITH features AS (
    SELECT *, 'current' AS model_name FROM build_feature_table
    UNION ALL BY NAME
    SELECT * EXCLUDE (future_volume, future_tone, conflict_mean_30d, tone_mean_30d), 'earlier' AS model_name
    FROM build_earlier_feature_table
),
named AS (
    SELECT model_name, event_date, pair_id, label, map(list(feature), list(amount::DOUBLE)) AS known
    FROM (
        UNPIVOT (FROM features LEFT JOIN model_pair_stats USING (model_name, pair_id))
        ON COLUMNS(* EXCLUDE (model_name, event_date, pair_id, label)) INTO NAME feature VALUE amount
    )
    GROUP BY model_name, event_date, pair_id, label
)
SELECT row_number() OVER () AS row_id, model_name, event_date, pair_id, label, base_margin,
       list_transform(feature_names, lambda wanted: coalesce(known[wanted], 0)) AS inputs
FROM named JOIN model_bundles USING (model_name)
