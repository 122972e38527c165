WITH marked AS (
    SELECT *, coalesce(epoch_us(published_at) - epoch_us(lag(published_at) OVER in_order) > 3600000000, true) AS opens
    FROM feed_events
    WHERE package <> '' AND is_on_time
    WINDOW in_order AS (PARTITION BY ecosystem, package ORDER BY published_at)
)
SELECT ecosystem, package, started_at, max(published_at) AS ended_at, count(*) AS announcements
FROM (
    SELECT *, max(published_at) FILTER (opens)
                  OVER (PARTITION BY ecosystem, package ORDER BY published_at) AS started_at
    FROM marked
)
GROUP BY ALL
