SELECT *, CASE WHEN major = 0 THEN '0.y.z' ELSE '>=1.0.0' END AS phase,
       last_day(make_timestamp(epoch_us(published_at))) AS month_end
FROM curate_releases
WHERE published_at >= TIMESTAMPTZ '1990-01-01 00:00:00+00'
