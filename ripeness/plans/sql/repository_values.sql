-- The phase is null for a package without a validly dated release.
SELECT ecosystem, phase,
       unnest(['stars', 'forks', 'contributors', 'dependent_projects', 'issues', 'size_mb']) AS metric,
       unnest([stars, forks, contributors, dependent_projects, issues, size_kb / 1024]) AS value
FROM curate_repositories LEFT JOIN package_summary USING (ecosystem, package)
