SELECT ecosystem, phase, releases, coalesce(dependents, 0)::HUGEINT + coalesce(dependent_projects, 0) > 0 AS is_used
FROM package_summary
LEFT JOIN curate_repositories USING (ecosystem, package)
LEFT JOIN (
    SELECT ecosystem, target AS package, count(DISTINCT source) AS dependents FROM curate_dependencies GROUP BY ALL
) USING (ecosystem, package)
