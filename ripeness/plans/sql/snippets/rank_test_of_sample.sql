-- Mann-Whitney from mid-ranks for each struct grp of sample(grp, value, in_a).
-- The normal tail is the density at z times the integral of exp(-z t - t^2 / 2), by Simpson's rule.
SELECT grp.*, n_a, n_b, least(wins, pairs - wins) AS u, delta,
       CASE WHEN abs(delta) < 0.147 THEN 'negligible' WHEN abs(delta) < 0.33 THEN 'small'
            WHEN abs(delta) < 0.474 THEN 'medium' WHEN delta IS NOT NULL THEN 'large' END AS effect,
       CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value, 2 * p_value AS p_two_sided
FROM (
    SELECT *, nullif(n_a::DOUBLE * n_b, 0) AS pairs,
           CASE WHEN pairs > 0 THEN rank_sum - n_a * (n_a + 1) / 2 END AS wins,
           2 * wins / pairs - 1 AS delta,
           abs(abs(wins - pairs / 2) - 0.5) / sqrt(pairs / (n_a + n_b) * nullif(rank_variance, 0)) AS z,
           0.01 / (z + 4) AS step,
           exp(-z * z / 2) / sqrt(2 * pi()) * step / 3 * (1 + list_sum(list_transform(
               range(1, 4000), lambda i: (2 + 2 * (i % 2)) * exp(-z * i * step - (i * step) ^ 2 / 2)))) AS tail
    FROM (
        SELECT grp, count(value) FILTER (in_a) AS n_a, count(value) FILTER (NOT in_a) AS n_b,
               sum(mid_rank) FILTER (in_a) AS rank_sum, var_samp(mid_rank) AS rank_variance
        FROM (
            SELECT *, CASE WHEN value IS NOT NULL
                           THEN rank() OVER (PARTITION BY grp ORDER BY value NULLS LAST)
                                + (count(*) OVER (PARTITION BY grp, value) - 1) / 2 END AS mid_rank
            FROM sample
        )
        GROUP BY grp
    )
)
