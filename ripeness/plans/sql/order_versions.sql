SELECT *, place = max(place) OVER (PARTITION BY ecosystem, package) AS is_highest
FROM (
    SELECT DISTINCT ecosystem, package, version,
           dense_rank() OVER (PARTITION BY ecosystem, package ORDER BY major, minor, patch, misc NULLS LAST) AS place
    FROM judged_releases
    WHERE package IS NOT NULL AND splits
)
