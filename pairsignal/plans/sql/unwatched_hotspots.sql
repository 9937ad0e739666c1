-- uses: parsed_events
SELECT (row_number() OVER (ORDER BY n_conflict DESC, pair_id))::INT AS conflict_rank, *
FROM (
    SELECT pair_id,
           max(n_unwatched) AS n_unwatched,
           count(*) AS n_events,
           count(*) FILTER (class_value >= 3) AS n_conflict,
           avg(coalesce(tone_value, 0)) AS avg_tone
    FROM parsed_events
    WHERE n_unwatched > 0 AND actor1 <> '' AND actor2 <> '' AND actor1 <> actor2 AND event_day >= DATE '2024-01-01'
    GROUP BY pair_id
)
QUALIFY conflict_rank <= 20
