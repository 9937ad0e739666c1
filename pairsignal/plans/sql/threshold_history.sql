-- uses: label_inputs
SELECT as_of, count(*) AS n_rows, quantile_cont(baseline, 0.5) AS alpha, quantile_cont(baseline, 0.75) AS v_critical
FROM (SELECT DISTINCT event_date AS as_of FROM label_inputs) JOIN label_inputs ON event_date <= as_of
GROUP BY as_of
