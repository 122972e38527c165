WITH best AS (
    SELECT * FROM admitted_releases QUALIFY rank = max(rank) OVER (PARTITION BY ecosystem, target, requirement)
), lags AS (
    SELECT b.ecosystem, target, requirement, b.version AS best_version,
           count(*) FILTER (r.rank > b.rank) AS releases_behind,
           b.major = 0 AND max(r.major) > 0 AS stuck
    FROM best b JOIN dated_releases r ON r.ecosystem = b.ecosystem AND r.package = b.target
    GROUP BY b.ecosystem, target, requirement, b.version, b.major
)
SELECT DISTINCT ecosystem, source, target, requirement,
       CASE WHEN best_version IS NULL THEN 'unsatisfied'
            WHEN releases_behind = 0 THEN 'current' ELSE 'outdated' END AS status,
       best_version, releases_behind, stuck IS TRUE AS stuck_in_pre
FROM current_edges LEFT JOIN lags USING (ecosystem, target, requirement)
