SELECT ecosystem, count(pre_share) AS instants, avg(pre_share) AS mean, stddev_samp(pre_share) AS stddev,
       median(pre_share) AS median, max(packages) FILTER (k = 29) AS last_packages,
       max(pre_share) FILTER (k = 29) AS last_pre_share, max(active_share) FILTER (k = 29) AS last_active_share,
       max(pre_share_of_active) FILTER (k = 29) AS last_pre_share_of_active
FROM activity_snapshots
GROUP BY ecosystem
