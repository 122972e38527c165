-- Every pair of packages with a path of at least one link from the first to the second.
WITH RECURSIVE reach AS (
    SELECT * FROM links
    UNION
    SELECT r.ecosystem, r.source, l.target
    FROM reach r JOIN links l ON l.ecosystem = r.ecosystem AND l.source = r.target
)
SELECT * FROM reach
