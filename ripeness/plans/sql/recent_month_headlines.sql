WITH starts AS (
    SELECT ecosystem, list(pre_share ORDER BY month_end)[-1] AS born_pre_share,
           list(share_1_0_0 + share_0_1_0 ORDER BY month_end)[-2] AS default_start_share
    FROM monthly_initial_versions WHERE year(month_end) BETWEEN 2013 AND 2019 GROUP BY ecosystem
), growth AS (
    SELECT ecosystem, list(releases ORDER BY month_end)[-1] AS last_month_releases,
           list(pre_share ORDER BY month_end)[-1] AS last_month_pre_share
    FROM monthly_growth WHERE year(month_end) BETWEEN 2013 AND 2019 GROUP BY ecosystem
), recent AS (
    SELECT ecosystem, avg((major = 0)::INTEGER) FILTER (year(month_end) >= 2019) AS born_pre_since_2019
    FROM first_releases GROUP BY ecosystem
)
SELECT ecosystem, born_pre_share, default_start_share, last_month_releases, last_month_pre_share, born_pre_since_2019
FROM recent LEFT JOIN starts USING (ecosystem) LEFT JOIN growth USING (ecosystem)
