SELECT s.ecosystem, d.source, d.version, d.target, nullif(d.requirement, '') AS requirement
FROM dump_dependencies d
JOIN raw_releases s ON s.ecosystem = d.platform AND s.package = d.source AND s.version = d.version
SEMI JOIN raw_releases t ON t.ecosystem = d.platform AND t.package = d.target
WHERE d.target_platform = d.platform AND (d.kind = 'runtime' OR d.kind = 'normal' AND d.platform = 'Cargo')
