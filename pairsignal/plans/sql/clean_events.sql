-- uses: parsed_events
SELECT event_id, published_at, event_day AS event_date, actor1, actor2, pair_id,
       coalesce(class_value, 0) AS event_class,
       coalesce(impact_value, 0) AS impact,
       coalesce(mentions_value, 0) AS mentions,
       coalesce(tone_value, 0) AS tone,
       coalesce(class_value >= 3, false)::INT AS is_conflict
FROM parsed_events
WHERE is_kept
