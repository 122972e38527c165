SELECT ecosystem, start_year, initial_version, count(*) FILTER (label = initial_version) AS packages,
       packages / count(*) AS share
FROM (
    SELECT ecosystem, year(month_end)::INTEGER AS start_year,
           CASE WHEN number IN ('1.0.0', '0.1.0', '0.0.1', '0.0.0') THEN number
                WHEN major = 0 THEN 'other-pre' ELSE 'other-post' END AS label,
           unnest(['1.0.0', '0.1.0', '0.0.1', '0.0.0', 'other-pre', 'other-post']) AS initial_version
    FROM first_releases
)
GROUP BY ecosystem, start_year, initial_version
