-- uses: label_inputs
WITH spans AS (
    SELECT fold,
           first_day + n - (6 - fold) * (n // 6) AS test_start,
           test_start + n // 6 - 1 AS test_end,
           test_start - 8 AS train_end
    FROM (
        SELECT unnest([1, 2, 3, 4, 5]) AS fold, min(event_date) AS first_day, count(DISTINCT event_date)::INT AS n
        FROM label_inputs
        WHERE is_labelled
    )
    WHERE n >= 6
),
folds AS (
    SELECT spans.*, quantile_cont(baseline, 0.5) AS alpha, quantile_cont(baseline, 0.75) AS v_critical
    FROM spans JOIN label_inputs ON event_date <= train_end
    GROUP BY ALL
),
judged AS (
    SELECT *,
           if(baseline + alpha = 0, future_volume > 0, (future_volume - baseline) / (baseline + alpha) - 0.4 > 1e-9)
           OR (future_volume - v_critical >= -1e-9 AND future_tone + 4 <= 1e-9) AS is_positive
    FROM folds JOIN label_inputs ON event_date <= test_end
)
SELECT fold, train_end, test_start, test_end,
       count(*) FILTER (event_date <= train_end) AS n_train,
       count(*) FILTER (event_date >= test_start) AS n_test,
       alpha, v_critical,
       count(*) FILTER (is_positive AND event_date <= train_end) AS train_positives,
       count(*) FILTER (is_positive AND event_date >= test_start) AS test_positives
FROM judged
GROUP BY fold, train_end, test_start, test_end, alpha, v_critical
