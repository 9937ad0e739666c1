-- uses: parsed_events
SELECT event_id, published_at, event_date, actor1, actor2,
       CASE WHEN actor1 IS NULL OR actor2 IS NULL OR actor1 = '' OR actor2 = '' THEN 'missing_actor'
            WHEN n_unwatched > 0 THEN 'unwatched_actor'
            WHEN event_day IS NULL THEN 'bad_date'
            WHEN event_day < DATE '2024-01-01' THEN 'before_cutoff'
            ELSE 'same_actor' END AS reason
FROM parsed_events
WHERE NOT is_kept
