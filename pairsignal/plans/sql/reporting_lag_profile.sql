-- uses: parsed_events
SELECT *, sum(n_events) OVER (ORDER BY lag_days) / sum(n_events) OVER () AS cumulative_share
FROM (
    SELECT (published_day - event_day)::INT AS lag_days,
           count(*) AS n_events,
           count(*) FILTER (class_value >= 3) AS n_conflict,
           count(DISTINCT (pair_id, event_day)) AS n_pair_days
    FROM parsed_events
    WHERE is_kept
    GROUP BY lag_days
)
