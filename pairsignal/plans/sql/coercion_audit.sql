-- uses: parsed_events
SELECT event_day AS event_date, measure,
       count(*) AS n_rows,
       count(*) FILTER (text IS NULL OR text = '') AS n_missing,
       count(*) FILTER (text <> '' AND number IS NULL) AS n_unreadable,
       avg(coalesce(number, 0)) AS mean_as_used,
       avg(number) AS mean_readable
FROM (
    SELECT event_day,
           unnest(['event_class', 'impact', 'mentions', 'tone']) AS measure,
           unnest([event_class, impact, mentions, tone]) AS text,
           unnest([class_value, impact_value, mentions_value, tone_value]) AS number
    FROM parsed_events
    WHERE is_kept
)
GROUP BY event_day, measure
