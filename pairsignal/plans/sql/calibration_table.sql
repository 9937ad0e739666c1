-- uses: score_history
WITH bins AS (
    SELECT least(floor(10 * risk), 9)::INT AS risk_bin, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
           avg(risk) AS mean_risk, n_positive / n_rows AS observed_rate
    FROM score_history
    WHERE label IS NOT NULL
    GROUP BY risk_bin
)
SELECT *, (SELECT sum(n_rows * abs(mean_risk - observed_rate)) / sum(n_rows) FROM bins) AS calibration_error FROM bins
