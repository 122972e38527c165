SELECT ecosystem, month_end, count(package) AS new_packages, avg((major = 0)::INTEGER) AS pre_share,
       avg((number = '1.0.0')::INTEGER) AS share_1_0_0, avg((number = '0.1.0')::INTEGER) AS share_0_1_0,
       lag(pre_share) OVER (PARTITION BY ecosystem ORDER BY month_end) AS previous_pre_share
FROM (SELECT ecosystem, $each_month AS month_end FROM first_releases GROUP BY ecosystem)
LEFT JOIN first_releases USING (ecosystem, month_end)
GROUP BY ecosystem, month_end
