SELECT platform AS ecosystem, package, nullif(repository, '') AS repository, created_at, dependent_projects,
       stars, forks, watchers, issues, contributors, size_kb
FROM dump_projects p
SEMI JOIN raw_releases r ON r.ecosystem = p.platform AND r.package = p.package
WHERE host = 'GitHub'
