WITH texts AS (
    SELECT ecosystem, version, count(*) AS uses
    FROM dump_versions JOIN ecosystems ON platform = ecosystem
    WHERE version IS NOT NULL
    GROUP BY ALL
), parts AS (
    SELECT *, $version_parts FROM texts WHERE splits
)
SELECT ecosystem, version, texts.uses,
       CASE WHEN splits IS NULL THEN 'non_compliant' WHEN misc IS NULL THEN 'release' ELSE 'prerelease' END AS status,
       major, minor, patch, misc, major || '.' || minor || '.' || patch || coalesce(misc, '') AS canonical
FROM texts LEFT JOIN parts USING (ecosystem, version)
