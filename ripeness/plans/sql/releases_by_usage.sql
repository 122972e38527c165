SELECT ecosystem, is_used, count(*) AS packages, median(releases) AS median_releases FROM usage_entries GROUP BY ALL
