WITH direct AS (
    SELECT ecosystem, target AS package, count(*) AS direct_count FROM links GROUP BY ALL
), reaching AS (
    SELECT p.ecosystem, target AS package, count(*) AS all_count, count(*) FILTER (major > 0) AS stable_count
    FROM paths p JOIN latest_releases l ON l.ecosystem = p.ecosystem AND l.package = p.source
    WHERE source <> target
    GROUP BY p.ecosystem, target
)
SELECT ecosystem, package, phase, coalesce(direct_count, 0) AS direct_dependents,
       coalesce(all_count, 0) AS all_dependents, coalesce(stable_count, 0) AS stable_dependents
FROM latest_releases LEFT JOIN direct USING (ecosystem, package) LEFT JOIN reaching USING (ecosystem, package)
