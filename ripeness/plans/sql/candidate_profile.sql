WITH dates AS (
    SELECT ecosystem, package, min(published_at) AS created_at, min(published_at) FILTER (major > 0) AS reached_at,
           max(published_at) AS last_release_at,
           count(*) FILTER (major = 0) AS pre_releases, count(*) FILTER (major > 0) AS post_releases
    FROM dated_releases GROUP BY ALL
), incoming AS (
    SELECT ecosystem, target AS package, count(DISTINCT source) AS dependents FROM curate_dependencies GROUP BY ALL
), outgoing AS (
    SELECT ecosystem, source AS package,
           count(*) FILTER (i_dev) AS pre_dependencies, count(*) FILTER (NOT i_dev) AS post_dependencies
    FROM last_edge_per_pair GROUP BY ALL
)
SELECT * FROM dates LEFT JOIN incoming USING (ecosystem, package) LEFT JOIN outgoing USING (ecosystem, package)
