-- The numbers of a box plot for each struct grp of sample(grp, value).
SELECT grp.*, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS minimum,
       q1, median(value) AS median, q3, max(value) AS maximum,
       min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, quantile_cont(value, 0.25) OVER (PARTITION BY grp) AS q1,
           quantile_cont(value, 0.75) OVER (PARTITION BY grp) AS q3,
           value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM sample
)
GROUP BY grp, q1, q3
