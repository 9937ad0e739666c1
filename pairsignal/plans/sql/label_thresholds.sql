-- uses: label_inputs
SELECT quantile_cont(baseline, 0.5) AS alpha,
       quantile_cont(baseline, 0.75) AS v_critical,
       count(*) AS n_rows,
       count(DISTINCT pair_id) AS n_pairs,
       min(event_date) AS first_date,
       max(event_date) AS last_date
FROM label_inputs
