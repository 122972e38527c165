WITH classes AS (
    SELECT ecosystem, requirement, $intervals_text AS intervals,
           bool_or(hi[1] > 1e29) AS i_major,
           bool_or([lowest[1], 1e25::HUGEINT, 0, 0] BETWEEN lo AND hi) AS i_minor,
           bool_or([lowest[1], lowest[2], 1e25::HUGEINT, 0] BETWEEN lo AND hi) AS i_patch,
           bool_and(hi <= [1, 0, 0, 0]) AS i_dev
    FROM (SELECT *, min(lo) OVER (PARTITION BY ecosystem, requirement) AS lowest FROM admitted_intervals)
    GROUP BY ecosystem, requirement
), texts AS (
    SELECT ecosystem, requirement, count(*) AS uses
    FROM dump_dependencies JOIN ecosystems ON platform = ecosystem
    WHERE requirement IS NOT NULL
    GROUP BY ALL
)
SELECT ecosystem, requirement, uses, coalesce(classes.intervals, 'empty') AS intervals,
       classes.intervals IS NULL AS i_empty, i_major IS TRUE AS i_major, i_minor IS TRUE AS i_minor,
       i_patch IS TRUE AS i_patch, i_dev IS TRUE AS i_dev
FROM texts LEFT JOIN classes USING (ecosystem, requirement)
