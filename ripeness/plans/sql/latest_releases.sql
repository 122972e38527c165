SELECT *, published_at >= TIMESTAMPTZ '2019-01-01 00:00:00+00' AS is_active
FROM dated_releases
QUALIFY rank = max(rank) OVER (PARTITION BY ecosystem, package)
