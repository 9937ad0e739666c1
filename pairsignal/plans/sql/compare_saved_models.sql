-- uses: model_scores
WITH shared AS (
    SELECT * FROM model_scores QUALIFY count(label) OVER (PARTITION BY event_date, pair_id) = 2
),
ranked AS (
    SELECT model.model_name, truth.model_name AS label_rule, model.risk, truth.label,
           (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS mean_rank
    FROM shared AS model JOIN shared AS truth USING (event_date, pair_id)
    WINDOW by_risk AS (PARTITION BY model.model_name, truth.model_name ORDER BY model.risk)
),
cases AS (
    SELECT *, unnest(['current', 'earlier']) AS label_rule FROM (SELECT unnest(['current', 'earlier']) AS model_name)
)
SELECT model_name, label_rule,
       count(label) AS n_rows,
       count(*) FILTER (label = 1) AS n_positive,
       (avg(mean_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_rows - n_positive, 0) AS auc,
       avg((risk - label) ** 2) AS brier,
       avg(risk) AS mean_risk
FROM cases LEFT JOIN ranked USING (model_name, label_rule)
GROUP BY model_name, label_rule
