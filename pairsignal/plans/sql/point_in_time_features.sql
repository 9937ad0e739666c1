-- uses: dense_pair_panel, clean_events
WITH frame_days AS (
    SELECT today.event_date, today.pair_id, past.event_date AS frame_day
    FROM dense_pair_panel AS today
    JOIN dense_pair_panel AS past
      ON past.pair_id = today.pair_id AND past.event_date BETWEEN today.event_date - 29 AND today.event_date
),
events AS (
    SELECT pair_id, event_date AS frame_day, (published_at AT TIME ZONE 'UTC')::DATE AS published_day, is_conflict, tone
    FROM clean_events
),
as_known AS (
    SELECT event_date, pair_id, event_date - frame_day AS age,
           count(*) FILTER (published_day <= event_date) AS known,
           count(*) FILTER (published_day > event_date) AS unseen,
           count(*) FILTER (published_day <= event_date AND is_conflict = 1) AS conflicts,
           coalesce(avg(tone) FILTER (published_day <= event_date), 0) AS known_tone
    FROM frame_days LEFT JOIN events USING (pair_id, frame_day)
    GROUP BY event_date, pair_id, frame_day
)
SELECT event_date, pair_id,
       (sum(known) FILTER (age = 0))::BIGINT AS n_events,
       (sum(known) FILTER (age < 7))::BIGINT AS events_7d,
       avg(known_tone) FILTER (age < 7) AS tone_mean_7d,
       7 * avg(conflicts) AS baseline,
       (sum(unseen) FILTER (age < 7))::BIGINT AS unseen_7d
FROM as_known
GROUP BY event_date, pair_id
