count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev, min(value)::DOUBLE AS minimum,
quantile_cont(value::DOUBLE, 0.25) AS q1, quantile_cont(value::DOUBLE, 0.5) AS median,
quantile_cont(value::DOUBLE, 0.75) AS q3, max(value)::DOUBLE AS maximum
