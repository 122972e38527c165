SELECT ecosystem, k, snapshot_at, count(package) AS packages,
       count(*) FILTER (phase = '0.y.z') AS pre_packages, count(*) FILTER (phase = '>=1.0.0') AS post_packages,
       count(*) FILTER (is_active) AS active, count(*) FILTER (is_active AND phase = '0.y.z') AS active_pre,
       count(*) FILTER (is_active AND phase = '>=1.0.0') AS active_post,
       pre_packages / nullif(packages, 0) AS pre_share, active / nullif(packages, 0) AS active_share,
       active_pre / nullif(active, 0) AS pre_share_of_active
FROM (SELECT DISTINCT ecosystem, unnest(range(30))::INTEGER AS k FROM latest_releases)
JOIN instants USING (k)
LEFT JOIN package_snapshots USING (ecosystem, k, snapshot_at)
GROUP BY ecosystem, k, snapshot_at
