WITH required AS (
    SELECT ecosystem, source, rank, target, max(requirement) AS requirement FROM curate_dependencies GROUP BY ALL
), compared AS (
    SELECT ecosystem, source, rank, target, o.requirement AS old_requirement, n.requirement AS new_requirement
    FROM (SELECT * REPLACE (rank + 1 AS rank) FROM required) o
    FULL JOIN required n USING (ecosystem, source, rank, target)
    WHERE rank > 1 AND o.requirement IS DISTINCT FROM n.requirement
), sets AS (
    SELECT ecosystem, requirement, list({lo: lo, hi: hi} ORDER BY lo) AS pieces FROM admitted_intervals GROUP BY ALL
), common AS (
    SELECT c.*, list({lo: greatest(o.lo, n.lo), hi: least(o.hi, n.hi)} ORDER BY o.lo, n.lo) AS pieces
    FROM (SELECT DISTINCT ecosystem, old_requirement, new_requirement FROM compared) c
    JOIN admitted_intervals o ON o.ecosystem = c.ecosystem AND o.requirement = old_requirement
    JOIN admitted_intervals n ON n.ecosystem = c.ecosystem AND n.requirement = new_requirement
    WHERE greatest(o.lo, n.lo) < least(o.hi, n.hi)
    GROUP BY ALL
)
SELECT c.ecosystem, source, c.rank, target, r.version, if(r.major = 0, '0.y.z', '>=1.0.0') AS phase, s.release_type,
       c.old_requirement, c.new_requirement,
       CASE WHEN c.old_requirement IS NULL THEN 'added' WHEN c.new_requirement IS NULL THEN 'removed'
            WHEN o.pieces IS NULL OR n.pieces IS NULL THEN 'unreadable' WHEN o.pieces = n.pieces THEN 'respelled'
            WHEN b.pieces = o.pieces THEN 'widened' WHEN b.pieces = n.pieces THEN 'narrowed'
            WHEN b.pieces IS NOT NULL THEN 'shifted' ELSE 'disjoint' END AS change
FROM compared c
LEFT JOIN common b USING (ecosystem, old_requirement, new_requirement)
JOIN curate_releases r ON r.ecosystem = c.ecosystem AND r.package = source AND r.rank = c.rank
JOIN release_steps s ON s.ecosystem = c.ecosystem AND s.package = source AND s.rank = c.rank
LEFT JOIN sets o ON o.ecosystem = c.ecosystem AND o.requirement = c.old_requirement
LEFT JOIN sets n ON n.ecosystem = c.ecosystem AND n.requirement = c.new_requirement
