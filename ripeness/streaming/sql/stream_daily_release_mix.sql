SELECT ecosystem, make_timestamp(epoch_us(published_at))::DATE AS release_day,
       count(*) FILTER (is_on_time) AS on_time, count(*) FILTER (NOT is_on_time) AS late,
       count(*) FILTER (is_on_time AND major = 0) AS pre_on_time, pre_on_time / nullif(on_time, 0) AS pre_share
FROM clean_events
WHERE year(release_day) >= 1990
GROUP BY ecosystem, release_day
