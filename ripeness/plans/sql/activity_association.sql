WITH counts AS (
    SELECT ecosystem, count(*) FILTER (is_active AND major = 0) AS a, count(*) FILTER (is_active AND major > 0) AS b,
           count(*) FILTER (NOT is_active AND major = 0) AS c, count(*) FILTER (NOT is_active AND major > 0) AS d
    FROM latest_releases
    GROUP BY ecosystem
), same_margins AS (
    SELECT *, lgamma(a + b + 1) + lgamma(c + d + 1) + lgamma(a + c + 1) + lgamma(b + d + 1) - lgamma(a + b + c + d + 1)
              - lgamma(a + shift + 1) - lgamma(b - shift + 1) - lgamma(c - shift + 1) - lgamma(d + shift + 1) AS log_p,
           max(log_p) FILTER (shift = 0) OVER (PARTITION BY ecosystem) AS log_observed
    FROM (SELECT *, unnest(generate_series(-least(a, d), least(b, c))) AS shift FROM counts)
), summed AS (
    SELECT ecosystem, a, b, c, d, sum(exp(log_p)) AS p FROM same_margins WHERE log_p <= log_observed + 1e-7 GROUP BY ALL
)
SELECT ecosystem, a AS active_pre, b AS active_post, c AS inactive_pre, d AS inactive_post,
       a * d / nullif(b * c, 0) AS odds_ratio, if(p < 1e-300, 0, least(p, 1)) AS p_value
FROM summed
