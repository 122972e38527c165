SELECT ecosystem, if(releases >= 5, '5+', releases::VARCHAR) AS bucket, count(*) AS packages,
       count(*) / sum(count(*)) OVER (PARTITION BY ecosystem) AS share
FROM (SELECT unnest([ecosystem, 'all']) AS ecosystem, releases FROM package_summary)
GROUP BY ecosystem, bucket
