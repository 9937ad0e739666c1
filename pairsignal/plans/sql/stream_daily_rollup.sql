-- uses: daily_pair_rollup, clean_events
SELECT *
FROM daily_pair_rollup
JOIN (
    SELECT event_date, pair_id,
           count(*) FILTER ((published_at AT TIME ZONE 'UTC')::DATE > event_date) AS n_late,
           max(published_at) AS last_published_at
    FROM clean_events
    GROUP BY event_date, pair_id
) USING (event_date, pair_id)
