SELECT event_id, published_at,
       nullif(event_date, '') AS event_date,
       nullif(actor1, '') AS actor1,
       nullif(actor2, '') AS actor2,
       nullif(event_class, '') AS event_class,
       nullif(impact, '') AS impact,
       nullif(mentions, '') AS mentions,
       nullif(tone, '') AS tone,
       nullif(source_url, '') AS source_url
FROM news_events
