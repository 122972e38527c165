SELECT ecosystem, coalesce(l.phase, 'all') AS phase, count(*) FILTER (is_active) AS active,
       count(*) FILTER (NOT is_active) AS inactive, active / count(*) AS active_share
FROM latest_releases l
SEMI JOIN (SELECT ecosystem, max(target) AS package FROM curate_dependencies GROUP BY ecosystem, source, rank)
    USING (ecosystem, package)
GROUP BY ecosystem, ROLLUP (l.phase)
