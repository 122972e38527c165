SELECT ecosystem, package, phase, count(*) AS releases,
       epoch_us(arg_max(published_at, rank)) - epoch_us(arg_min(published_at, rank)) AS age_us,
       age_us / 2592e9 AS age_months, min(published_at) AS earliest_at, max(published_at) AS latest_at,
       CASE WHEN releases > 1 THEN (epoch_us(latest_at) - epoch_us(earliest_at)) / (releases * 864e8) END AS delay_days
FROM dated_releases
GROUP BY ecosystem, package, phase
