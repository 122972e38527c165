WITH declared AS (
    SELECT DISTINCT ecosystem, source, version, target, requirement, published_at FROM dated_edges
), with_resolved AS (
    SELECT e.*, arg_max(a.version, a.rank) AS resolved_version
    FROM declared e
    LEFT JOIN admitted_releases a
        ON a.ecosystem = e.ecosystem AND a.target = e.target AND a.requirement = e.requirement
       AND a.published_at <= e.published_at
    GROUP BY ALL
)
SELECT e.*, arg_max(r.version, r.rank) AS newest_version
FROM with_resolved e
LEFT JOIN dated_releases r ON r.ecosystem = e.ecosystem AND r.package = e.target AND r.published_at <= e.published_at
GROUP BY ALL
