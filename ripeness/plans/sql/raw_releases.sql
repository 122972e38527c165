SELECT ecosystem, nullif(package, '') AS package, nullif(version, '') AS version, published_at
FROM dump_versions JOIN ecosystems ON platform = ecosystem
