SELECT d.*, s.rank, c.intervals, c.i_empty, c.i_major, c.i_minor, c.i_patch, c.i_dev
FROM extract_dependencies d
JOIN curate_releases s ON s.ecosystem = d.ecosystem AND s.package = d.source AND s.version = d.version
JOIN classify_requirements c ON c.ecosystem = d.ecosystem AND c.requirement = d.requirement
SEMI JOIN curate_releases t ON t.ecosystem = d.ecosystem AND t.package = d.target
