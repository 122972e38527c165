SELECT ecosystem, coalesce(l.phase, 'all') AS phase, count(*) FILTER (is_active) AS active,
       count(*) FILTER (NOT is_active) AS inactive, active / count(*) AS active_share,
       active / nullif(max(all_active), 0) AS share_of_active
FROM (SELECT *, count(*) FILTER (is_active) OVER (PARTITION BY ecosystem) AS all_active FROM latest_releases) l
GROUP BY ecosystem, ROLLUP (l.phase)
