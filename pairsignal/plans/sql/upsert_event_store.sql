SELECT *, min(published_at) OVER (PARTITION BY event_id) AS first_published_at
FROM news_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY published_at DESC) = 1
