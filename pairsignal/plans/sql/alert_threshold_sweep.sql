-- uses: score_history
SELECT threshold_pct,
       count(*) FILTER (is_alert AND label = 1) AS true_positives,
       count(*) FILTER (is_alert AND label = 0) AS false_positives,
       count(*) FILTER (NOT is_alert AND label = 1) AS false_negatives,
       count(*) FILTER (NOT is_alert AND label = 0) AS true_negatives,
       avg(label) FILTER (is_alert) AS precision,
       avg(is_alert::INT) FILTER (label = 1) AS recall,
       avg(is_alert::INT) FILTER (label = 0) AS false_alarm_rate
FROM (
    SELECT threshold_pct, label, risk > threshold_pct / 100 AS is_alert
    FROM (SELECT unnest(range(5, 100, 5))::INT AS threshold_pct) LEFT JOIN score_history ON label IS NOT NULL
)
GROUP BY threshold_pct
