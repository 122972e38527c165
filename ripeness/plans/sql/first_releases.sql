SELECT *, concat_ws('.', major, minor, patch) AS number
FROM dated_releases
QUALIFY rank = min(rank) OVER (PARTITION BY ecosystem, package)
