WITH known AS (
    SELECT DISTINCT ecosystem, package, true AS is_known FROM curate_releases
), outcomes AS (
    SELECT ecosystem, 'releases' AS dataset, package,
           CASE WHEN outcome <> 'clean' THEN outcome
                WHEN row_number() OVER (PARTITION BY ecosystem, package, outcome, major, minor, patch) > 1
                    THEN 'duplicate'
                ELSE 'kept' END AS outcome
    FROM judged_releases
    UNION ALL
    SELECT d.ecosystem, 'dependencies', source,
           CASE WHEN requirement IS NULL THEN 'incomplete' WHEN is_known IS NULL THEN 'unknown_target'
                WHEN s.rank IS NULL THEN 'unknown_source' ELSE 'kept' END
    FROM extract_dependencies d
    LEFT JOIN known t ON t.ecosystem = d.ecosystem AND t.package = d.target
    LEFT JOIN curate_releases s ON s.ecosystem = d.ecosystem AND s.package = d.source AND s.version = d.version
    UNION ALL
    SELECT ecosystem, 'repositories', package,
           CASE WHEN repository IS NULL OR created_at IS NULL
                     OR list_count([dependent_projects, stars, forks, watchers, issues, contributors, size_kb]) < 7
                    THEN 'incomplete'
                WHEN is_known IS NULL THEN 'unknown_package' ELSE 'kept' END
    FROM raw_repositories LEFT JOIN known USING (ecosystem, package)
)
SELECT ecosystem, dataset, outcome, count(*) AS row_count, count(DISTINCT package) AS packages
FROM outcomes
GROUP BY ALL
