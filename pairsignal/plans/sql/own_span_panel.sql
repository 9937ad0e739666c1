-- uses: dense_pair_panel
SELECT *
FROM dense_pair_panel
QUALIFY event_date BETWEEN min(event_date) FILTER (n_events > 0) OVER (PARTITION BY pair_id)
                       AND max(event_date) FILTER (n_events > 0) OVER (PARTITION BY pair_id)
