SELECT e.ecosystem, source, target, first_post_at AS reached_at,
       min(published_at) FILTER (published_at >= first_post_at AND NOT i_dev) AS adopted_at,
       (epoch_us(adopted_at) - epoch_us(first_post_at)) / 864e8 AS lag_days
FROM dated_edges e JOIN package_summary p ON p.ecosystem = e.ecosystem AND p.package = e.target
WHERE NOT i_empty
GROUP BY e.ecosystem, source, target, first_post_at
HAVING last(i_dev ORDER BY rank, requirement) FILTER (published_at < first_post_at)
