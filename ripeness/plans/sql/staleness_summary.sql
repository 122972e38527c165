SELECT ecosystem, $summary_of_value
FROM (SELECT ecosystem, (epoch_us(TIMESTAMP '2020-01-12') - epoch_us(latest_at)) / 864e8 AS value FROM package_summary)
GROUP BY ecosystem
