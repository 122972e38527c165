SELECT ecosystem, coalesce(p.phase, 'all') AS phase, count(*) AS packages, count(repository) AS with_repository,
       with_repository / packages AS share
FROM package_summary p LEFT JOIN curate_repositories USING (ecosystem, package)
GROUP BY ecosystem, ROLLUP (p.phase)
