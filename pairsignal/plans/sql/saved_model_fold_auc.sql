-- uses: score_history, time_folds
-- The AUC by the rank-sum formula, with tied risks sharing their mean rank.
WITH ranked AS (
    SELECT fold, label, (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS mean_rank
    FROM score_history JOIN time_folds USING (event_date, pair_id)
    WHERE fold > 0
    WINDOW by_risk AS (PARTITION BY fold ORDER BY risk)
)
SELECT *, avg(auc) OVER () AS mean_auc
FROM (
    SELECT fold,
           count(*) FILTER (label = 1) AS n_positive,
           count(*) FILTER (label = 0) AS n_negative,
           (avg(mean_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
    FROM ranked
    GROUP BY fold
)
