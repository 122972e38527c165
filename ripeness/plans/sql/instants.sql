SELECT k::INTEGER AS k,
       TIMESTAMPTZ '2013-01-01 00:00:00+00' + to_microseconds(k * 2556 * 86400000000 // 29) AS snapshot_at
FROM range(30) AS numbers(k)
