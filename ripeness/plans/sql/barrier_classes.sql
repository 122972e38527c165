SELECT ecosystem, count(*) AS packages, count(*) FILTER (pre_releases = 0) AS post_only,
       count(*) FILTER (post_releases = 0) AS pre_only, packages - post_only - pre_only AS crossed,
       post_only / packages AS post_only_share, pre_only / packages AS pre_only_share,
       crossed / packages AS crossed_share
FROM package_summary
GROUP BY ecosystem
