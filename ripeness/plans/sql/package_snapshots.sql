SELECT ecosystem, package, k, snapshot_at, version, published_at, phase,
       epoch_us(snapshot_at) - epoch_us(published_at) <= 365 * 86400000000 AS is_active
FROM dated_releases JOIN instants ON published_at <= snapshot_at
QUALIFY rank = max(rank) OVER (PARTITION BY ecosystem, package, k)
