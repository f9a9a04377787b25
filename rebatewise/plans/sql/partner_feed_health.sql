SELECT * FROM feed_health
