SELECT ecosystem, measure, $summary_of_value, threshold, avg((amount <= threshold)::INTEGER) AS threshold_share
FROM (
    SELECT *, min(amount) FILTER (measure = 'updates' AND amount >= 12)
                  OVER (PARTITION BY ecosystem, measure) AS threshold
    FROM crossings
)
GROUP BY ecosystem, measure, threshold
