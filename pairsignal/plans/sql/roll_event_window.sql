-- uses: parsed_events
SELECT event_day AS event_date,
       count(*) FILTER (was_stored) AS n_before,
       count(*) FILTER (is_stored AND NOT was_stored) AS n_added,
       count(*) FILTER (was_stored AND NOT is_stored) AS n_expired,
       count(*) FILTER (is_stored) AS n_after
FROM (
    SELECT event_day,
           published_day <= DATE '2024-06-22' AND event_day >= DATE '2024-06-22' - 180 AS was_stored,
           published_day <= DATE '2024-06-29' AND event_day >= DATE '2024-06-29' - 180 AS is_stored
    FROM parsed_events
    WHERE n_unwatched = 0
)
WHERE was_stored OR is_stored
GROUP BY event_day
