SELECT ecosystem, package, version, published_at AS crossed_at,
       (epoch_us(published_at) - epoch_us(created_at)) / 2592e9 AS months_in_pre, coalesce(dependents, 0) AS dependents
FROM clean_events JOIN candidate_profile USING (ecosystem, package)
WHERE reached_at IS NULL AND major > 0 AND published_at >= TIMESTAMPTZ '1990-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY ecosystem, package ORDER BY published_at, major, minor, patch, version) = 1
