-- uses: build_feature_table
WITH cells AS (
    UNPIVOT (SELECT label IS NOT NULL AS is_train, COLUMNS(* EXCLUDE (event_date, pair_id, label))::DOUBLE
             FROM build_feature_table)
    ON COLUMNS(* EXCLUDE (is_train)) INTO NAME feature VALUE amount
),
cuts AS (
    SELECT feature, list_transform(range(1, 10), lambda k: sorted[(k * len(sorted) + 9) // 10]) AS cuts
    FROM (SELECT feature, list(amount ORDER BY amount) AS sorted FROM cells WHERE is_train GROUP BY feature)
),
bins AS (
    SELECT feature, count(*) FILTER (is_train) AS train, count(*) FILTER (NOT is_train) AS recent,
           sum(amount::DECIMAL(38, 14)) FILTER (is_train) AS train_sum,
           sum(amount::DECIMAL(38, 14)) FILTER (NOT is_train) AS recent_sum
    FROM (SELECT *, len(list_filter(cuts, lambda cut: amount - cut > 1e-9)) AS bin FROM cells JOIN cuts USING (feature))
    GROUP BY feature, bin
),
shares AS (
    SELECT *, greatest(train / sum(train) OVER (PARTITION BY feature), 0.0001) AS t,
           greatest(recent / sum(recent) OVER (PARTITION BY feature), 0.0001) AS r
    FROM bins
)
SELECT feature, sum(train)::BIGINT AS n_train, sum(recent)::BIGINT AS n_recent,
       sum(train_sum) / sum(train) AS train_mean, sum(recent_sum) / sum(recent) AS recent_mean,
       sum((r - t) * ln(r / t)) AS stability_index
FROM shares
GROUP BY feature
