try_cast(regexp_extract(version, '^[vV]?(\d+)\.\d+\.\d+', 1) AS BIGINT) AS major,
try_cast(regexp_extract(version, '^[vV]?\d+\.(\d+)\.\d+', 1) AS BIGINT) AS minor,
try_cast(regexp_extract(version, '^[vV]?\d+\.\d+\.(\d+)', 1) AS BIGINT) AS patch,
nullif(regexp_replace(version, '^[vV]?\d+\.\d+\.\d+', ''), '') AS misc,
major IS NOT NULL AND minor IS NOT NULL AND patch IS NOT NULL AS splits
