SELECT r.ecosystem, r.package, r.rank, r.version, p.version AS previous_version,
       r.major - p.major AS d_major, r.minor - p.minor AS d_minor, r.patch - p.patch AS d_patch,
       CASE WHEN r.rank = 1 THEN 'initial' WHEN d_major <> 0 THEN 'major'
            WHEN d_minor <> 0 THEN 'minor' ELSE 'patch' END AS release_type,
       EXISTS (SELECT 1 FROM curate_releases h
               WHERE h.ecosystem = r.ecosystem AND h.package = r.package
                 AND h.rank > r.rank AND h.published_at < r.published_at) AS is_backport
FROM curate_releases r
LEFT JOIN curate_releases p ON p.ecosystem = r.ecosystem AND p.package = r.package AND p.rank = r.rank - 1
