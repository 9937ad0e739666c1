SELECT DISTINCT * FROM news_events
