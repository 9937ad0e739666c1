-- uses: dense_pair_panel, clean_events
-- Each day's 13 features from the events published by then, for the pairs that had any.
WITH events AS (
    SELECT *, greatest(event_date, (published_at AT TIME ZONE 'UTC')::DATE) AS known_on FROM clean_events
),
as_known AS (
    SELECT today.event_date, today.pair_id, today.event_date - past.event_date AS age,
           count(known_on) AS n, coalesce(sum(is_conflict), 0) AS conflicts, coalesce(sum(mentions), 0) AS said,
           coalesce(avg(impact), 0) AS day_impact, coalesce(avg(tone), 0) AS day_tone
    FROM dense_pair_panel AS today
    JOIN dense_pair_panel AS past
      ON past.pair_id = today.pair_id AND past.event_date BETWEEN today.event_date - 29 AND today.event_date
    LEFT JOIN events
      ON events.pair_id = past.pair_id AND events.event_date = past.event_date AND known_on <= today.event_date
    GROUP BY today.event_date, today.pair_id, past.event_date
)
SELECT event_date, pair_id,
       (sum(n) FILTER (age = 0))::BIGINT AS n_events,
       (sum(conflicts) FILTER (age = 0))::BIGINT AS n_conflict,
       sum(day_impact) FILTER (age = 0) AS avg_impact,
       sum(day_tone) FILTER (age = 0) AS avg_tone,
       (sum(said) FILTER (age = 0))::BIGINT AS n_mentions,
       (sum(n) FILTER (age < 3))::BIGINT AS events_3d,
       (sum(n) FILTER (age < 7))::BIGINT AS events_7d,
       (sum(n) FILTER (age < 14))::BIGINT AS events_14d,
       avg(day_tone) FILTER (age < 7) AS tone_mean_7d,
       avg(day_impact) FILTER (age < 7) AS impact_mean_7d,
       coalesce(sum(day_impact) FILTER (age = 0) - sum(day_impact) FILTER (age = 1), 0) AS impact_delta,
       coalesce(stddev_samp(day_tone) FILTER (age < 7), 0) AS tone_std_7d,
       7 * avg(conflicts) AS baseline
FROM as_known JOIN (SELECT pair_id, min(known_on) AS first_known FROM events GROUP BY pair_id) USING (pair_id)
WHERE event_date >= first_known
GROUP BY event_date, pair_id
