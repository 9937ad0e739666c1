-- uses: build_feature_table
WITH snapshot AS (
    SELECT * EXCLUDE (event_date, label)
    FROM build_feature_table
    WHERE event_date = (SELECT max(event_date) FROM build_feature_table)
),
wanted AS (
    SELECT *, unnest((SELECT list(pair_id) FROM snapshot)) AS pair_id
    FROM (
        SELECT model_name, unnest(feature_names) AS feature,
               generate_subscripts(feature_names, 1)::INT - 1 AS feature_no
        FROM model_bundles
    )
),
in_table AS (UNPIVOT snapshot ON COLUMNS(* EXCLUDE (pair_id)) INTO NAME feature VALUE table_value),
in_stats AS (UNPIVOT model_pair_stats ON pair_days, pair_rate INTO NAME feature VALUE stats_value)
SELECT model_name, pair_id, feature_no, feature,
       coalesce(table_value, stats_value, 0) AS feature_value,
       CASE WHEN table_value IS NOT NULL THEN 'table'
            WHEN stats_value IS NOT NULL THEN 'pair_stats'
            WHEN feature IN ('pair_days', 'pair_rate') THEN 'unseen_pair'
            ELSE 'absent_column' END AS origin
FROM wanted LEFT JOIN in_table USING (pair_id, feature) LEFT JOIN in_stats USING (model_name, pair_id, feature)
