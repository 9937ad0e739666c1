-- Every raw event with its readable values; null stands for an unreadable one.
WITH numbers AS (
    SELECT *,
           2 - coalesce(actor1 IN (SELECT actor FROM watched_actors), false)::INT
             - coalesce(actor2 IN (SELECT actor FROM watched_actors), false)::INT AS n_unwatched,
           list_transform(
               [event_class, impact, mentions, tone],
               lambda text: CASE
                   WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                        AND isfinite(try_cast(text AS DOUBLE))
                   THEN try_cast(text AS DOUBLE) END
           ) AS number
    FROM news_events
)
SELECT * EXCLUDE (number),
       CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '00010101'
            THEN try_strptime(event_date, '%Y%m%d')::DATE END AS event_day,
       (published_at AT TIME ZONE 'UTC')::DATE AS published_day,
       least(actor1, actor2) || '-' || greatest(actor1, actor2) AS pair_id,
       coalesce(n_unwatched = 0 AND actor1 <> actor2 AND event_day >= DATE '2024-01-01', false) AS is_kept,
       try_cast(trunc(number[1]) AS INT) AS class_value,
       number[2] AS impact_value,
       try_cast(trunc(number[3]) AS BIGINT) AS mentions_value,
       number[4] AS tone_value
FROM numbers
