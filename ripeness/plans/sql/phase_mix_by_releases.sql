SELECT ecosystem, if(p.releases = 1, '1', '2+') AS bucket, count(*) AS packages, sum(p.releases)::BIGINT AS releases,
       avg((pre_releases = p.releases)::INTEGER) AS pre_only_share,
       avg((post_releases = p.releases)::INTEGER) AS post_only_share,
       avg((pre_releases * post_releases > 0)::INTEGER) AS both_share,
       sum(pre_releases) / sum(p.releases) AS pre_release_share,
       sum(post_releases) / sum(p.releases) AS post_release_share
FROM package_summary p
GROUP BY ecosystem, bucket
