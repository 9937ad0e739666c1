-- uses: clean_events
SELECT pair_id,
       to_timestamp(slide * 21600) AS window_start,
       to_timestamp((slide + 4) * 21600) AS window_end,
       count(*) AS n_events,
       count(*) FILTER (event_class >= 3) AS n_conflict,
       avg(tone) AS avg_tone,
       greatest(least(sum(mentions), 9223372036854775807), -9223372036854775808)::BIGINT AS n_mentions
FROM (SELECT *, floor(epoch(published_at) / 21600) - unnest([0, 1, 2, 3]) AS slide FROM clean_events)
GROUP BY pair_id, slide
