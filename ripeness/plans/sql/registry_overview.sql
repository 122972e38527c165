WITH sizes AS (
    SELECT ecosystem,
           (SELECT count(DISTINCT package) FROM dated_releases t WHERE t.ecosystem = e.ecosystem) AS packages,
           (SELECT count(*) FROM dated_releases t WHERE t.ecosystem = e.ecosystem) AS releases,
           (SELECT count(*) FROM curate_dependencies t WHERE t.ecosystem = e.ecosystem) AS dependencies,
           (SELECT count(*) FROM curate_repositories t WHERE t.ecosystem = e.ecosystem) AS repositories,
           (SELECT min(published_at) FROM dated_releases t WHERE t.ecosystem = e.ecosystem) AS first_at
    FROM ecosystems e
)
SELECT * FROM sizes
UNION ALL
SELECT 'all', sum(packages)::BIGINT, sum(releases)::BIGINT, sum(dependencies)::BIGINT, sum(repositories)::BIGINT,
       min(first_at)
FROM sizes
