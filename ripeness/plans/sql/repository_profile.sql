SELECT ecosystem, phase, metric, count(*) AS n, avg(value) AS mean, median(value) AS median
FROM (
    SELECT * FROM repository_values WHERE phase IS NOT NULL
    UNION ALL
    SELECT ecosystem, phase, unnest(['releases', 'repository_months']),
           unnest([highest_rank, (epoch_us(TIMESTAMP '2020-01-12') - epoch_us(created_at)) / 2592e9])
    FROM curate_repositories JOIN package_summary USING (ecosystem, package)
)
GROUP BY ALL
