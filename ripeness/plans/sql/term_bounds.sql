-- What each term admits: from lo up to hi, or all but that if it is negated.
-- A bound is [major, minor, patch, side], where side 0 lies just before the version and side 1 just after it.
WITH numbered AS (
    SELECT *, list_transform(parts, lambda part: try_cast(part AS BIGINT)::HUGEINT) AS written,
           list_transform(through, lambda part: try_cast(part AS BIGINT)::HUGEINT) AS last,
           list_has_any(parts, ['*', 'x', 'X']) AS wild,
           CASE WHEN written[1] IS NULL THEN 0 WHEN written[2] IS NULL THEN 1
                WHEN written[3] IS NULL THEN 2 ELSE 3 END AS given,
           CASE WHEN given >= 1 THEN written[1] ELSE 0 END AS x,
           CASE WHEN given >= 2 THEN written[2] ELSE 0 END AS y,
           CASE WHEN given = 3 OR ecosystem = 'NPM' AND operator = '^' AND x > 0
                THEN coalesce(written[3], 0) ELSE 0 END AS z,
           CASE WHEN len(through) > 0 THEN 'span'
                WHEN ecosystem = 'NPM' AND operator IN ('^', '~') THEN operator
                WHEN wild OR ecosystem = 'NPM' AND given < 3 THEN 'prefix'
                WHEN operator <> '' THEN operator
                WHEN ecosystem = 'Cargo' THEN '^' ELSE '=' END AS form,
           [x + 1, 0, 0, 0] AS next_major, [x, y + 1, 0, 0] AS next_minor, [1e30::HUGEINT, 0, 0, 0] AS unbounded
    FROM requirement_terms
)
SELECT ecosystem, requirement, alternative, form = '!=' AS negated,
       CASE WHEN form IN ('<', '<=') THEN [0, 0, 0, 0] WHEN form = '>' THEN [x, y, z, 1] ELSE [x, y, z, 0] END AS lo,
       CASE WHEN form IN ('=', '!=', '<=') THEN [x, y, z, 1]
            WHEN form = '<' THEN [x, y, z, 0]
            WHEN form IN ('>', '>=') OR given = 0 THEN unbounded
            WHEN form = 'span' THEN CASE len(last) WHEN 1 THEN [last[1] + 1, 0, 0, 0]
                                                   WHEN 2 THEN [last[1], last[2] + 1, 0, 0]
                                                   ELSE list_append(last, 1) END
            WHEN form = '^' AND x > 0 THEN next_major
            WHEN form = '^' AND ecosystem = 'Packagist' THEN next_minor
            WHEN form = '^' AND given = 3 AND y = 0 THEN [0, 0, z + 1, 0]
            WHEN given = 1 THEN next_major
            WHEN given = 2 AND (form = '~>' OR form = '~' AND ecosystem = 'Packagist') THEN next_major
            ELSE next_minor END AS hi
FROM numbered
QUALIFY NOT bool_or(
    ecosystem = 'Cargo' AND wild AND operator <> ''
    OR form = '~>' AND given = 1
    OR form IN ('^', '~') AND given = 0
    OR form = 'span' AND list_has_any(parts || through, ['*', 'x', 'X'])
    OR ecosystem = 'NPM' AND form = 'span' AND term_count > 1
    OR len(list_filter(parts || through, lambda part: part ~ '\d+' AND try_cast(part AS BIGINT) IS NULL)) > 0
) OVER (PARTITION BY ecosystem, requirement)
