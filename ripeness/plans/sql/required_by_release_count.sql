SELECT ecosystem, if(highest_rank >= 5, '5+', highest_rank::VARCHAR) AS bucket, count(*) AS packages,
       count(target) AS required, count(target) / count(*) AS required_rate,
       count(target) / nullif(sum(count(target)) OVER (PARTITION BY ecosystem), 0) AS share_of_required
FROM package_summary
LEFT JOIN (SELECT DISTINCT ecosystem, target, target AS package FROM curate_dependencies) USING (ecosystem, package)
GROUP BY ecosystem, bucket
