-- The maximal intervals of each requirement, found by testing the requirement at each of its own bounds.
WITH probes AS (
    SELECT DISTINCT ecosystem, requirement, unnest([[0, 0, 0, 0], lo, hi, [1e30::HUGEINT, 0, 0, 0]]) AS probe
    FROM term_bounds
), per_alternative AS (
    SELECT ecosystem, requirement, probe, bool_and((lo <= probe AND probe < hi) <> negated) AS holds
    FROM probes JOIN term_bounds USING (ecosystem, requirement)
    GROUP BY ecosystem, requirement, probe, alternative
), changes AS (
    SELECT ecosystem, requirement, probe, bool_or(holds AND probe[1] < 1e29) AS admitted
    FROM per_alternative
    GROUP BY ecosystem, requirement, probe
    QUALIFY admitted <> lag(admitted, 1, false) OVER (PARTITION BY ecosystem, requirement ORDER BY probe)
)
SELECT ecosystem, requirement, probe AS lo, lead(probe) OVER (PARTITION BY ecosystem, requirement ORDER BY probe) AS hi
FROM changes
QUALIFY admitted
