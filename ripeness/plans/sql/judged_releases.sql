SELECT *, $version_parts, $release_outcome AS outcome
FROM raw_releases
