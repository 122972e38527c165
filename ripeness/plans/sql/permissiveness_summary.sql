SELECT ecosystem, metric, $summary_of_value
FROM (
    SELECT ecosystem, unnest(['patch', 'minor']) AS metric, unnest([patch_share, minor_share]) AS value
    FROM monthly_permissiveness
    WHERE edges > 0 AND year(month_end) BETWEEN 2013 AND 2019
)
GROUP BY ecosystem, metric
