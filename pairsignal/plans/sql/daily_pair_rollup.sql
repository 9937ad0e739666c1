-- uses: clean_events
SELECT event_date, pair_id,
       count(*) AS n_events,
       count(*) FILTER (event_class >= 3) AS n_conflict,
       avg(impact) AS avg_impact,
       avg(tone) AS avg_tone,
       greatest(least(sum(mentions), 9223372036854775807), -9223372036854775808)::BIGINT AS n_mentions
FROM clean_events
GROUP BY event_date, pair_id
