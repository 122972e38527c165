SELECT ecosystem,
       (SELECT count(*) FROM raw_releases t WHERE t.ecosystem = e.ecosystem) AS releases,
       (SELECT count(DISTINCT package) FROM raw_releases t WHERE t.ecosystem = e.ecosystem) AS packages,
       (SELECT count(*) FROM dump_dependencies WHERE platform = ecosystem AND target_platform = platform)
           AS dependencies_loaded,
       (SELECT count(*) FROM dump_dependencies WHERE platform = ecosystem AND target_platform = platform
           AND (kind = 'runtime' OR kind = 'normal' AND platform = 'Cargo')) AS dependencies_runtime,
       (SELECT count(*) FROM extract_dependencies t WHERE t.ecosystem = e.ecosystem) AS dependencies_kept,
       (SELECT count(*) FROM dump_projects WHERE platform = ecosystem AND host = 'GitHub') AS repositories_loaded,
       (SELECT count(*) FROM raw_repositories t WHERE t.ecosystem = e.ecosystem) AS repositories_kept
FROM ecosystems e
