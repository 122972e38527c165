-- Every release of a target that one of the requirements on it admits.
SELECT ecosystem, target, requirement, r.version, r.rank, r.major, r.published_at
FROM (SELECT DISTINCT ecosystem, target, target AS package, requirement FROM curate_dependencies)
JOIN admitted_intervals USING (ecosystem, requirement)
JOIN dated_releases r USING (ecosystem, package)
WHERE lo <= [major, minor, patch, 0] AND [major, minor, patch, 1] <= hi
