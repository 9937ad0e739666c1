-- uses: escalation_labels
WITH numbered AS (
    SELECT event_date, pair_id, row_number() OVER (ORDER BY event_date, pair_id) - 1 AS row_no
    FROM escalation_labels
    WHERE label IS NOT NULL
),
blocks AS (
    SELECT fold, n - (6 - fold) * (n // 6) AS n_train, n // 6 AS n_test
    FROM (SELECT unnest([1, 2, 3, 4, 5]) AS fold, (SELECT count(*) FROM numbered) AS n)
)
SELECT event_date, pair_id, row_no, coalesce(fold, 0) AS fold, n_train
FROM numbered LEFT JOIN blocks ON row_no >= n_train AND row_no < n_train + n_test
