SELECT t.ecosystem, t.cohort, t.months, coalesce(c.survival, 1) AS survival
FROM (
    SELECT DISTINCT ecosystem, cohort, unnest([0, 1, 3, 6, 12, 18, 24, 36, 48, 60]) AS months
    FROM time_to_stable_curves
) t
ASOF LEFT JOIN time_to_stable_curves c
    ON c.ecosystem = t.ecosystem AND c.cohort = t.cohort AND t.months * 2592000000000 >= c.duration_us
WHERE t.months > 0 OR t.cohort = 'all'
