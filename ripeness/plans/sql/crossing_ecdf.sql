SELECT DISTINCT ecosystem, measure, amount, value AS reading,
       count(*) OVER (PARTITION BY ecosystem, measure, amount) AS packages,
       cume_dist() OVER (PARTITION BY ecosystem, measure ORDER BY amount) AS cumulative_share
FROM crossings
