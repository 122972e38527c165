SELECT ecosystem, coalesce(c.phase, 'all') AS phase, metric, $summary_of_value
FROM cadence_values c
GROUP BY ecosystem, metric, ROLLUP (c.phase)
