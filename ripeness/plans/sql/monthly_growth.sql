SELECT ecosystem, month_end, count(f.rank) AS new_packages, count(r.rank) AS releases,
       avg((r.major = 0)::INTEGER) AS pre_share, avg((r.major > 0)::INTEGER) AS post_share
FROM (SELECT ecosystem, $each_month AS month_end FROM dated_releases GROUP BY ecosystem)
LEFT JOIN dated_releases r USING (ecosystem, month_end)
LEFT JOIN first_releases f USING (ecosystem, month_end, package, version)
GROUP BY ecosystem, month_end
