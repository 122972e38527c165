SELECT DISTINCT *, epoch_us(received_at) - epoch_us(published_at) <= 7 * 86400000000 AS is_on_time
FROM version_feed JOIN ecosystems ON platform = ecosystem
