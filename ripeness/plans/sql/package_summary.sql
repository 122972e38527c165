SELECT ecosystem, package, count(*) AS releases,
       count(*) FILTER (major = 0) AS pre_releases, count(*) FILTER (major > 0) AS post_releases,
       arg_min(version, rank) AS first_version, arg_min(published_at, rank) AS first_at,
       arg_max(version, rank) AS latest_version, arg_max(published_at, rank) AS latest_at,
       max(rank) AS highest_rank, arg_max(phase, rank) AS phase,
       arg_min(rank, rank_date) FILTER (major = 0) AS first_pre_rank,
       arg_min(published_at, rank_date) FILTER (major = 0) AS first_pre_at,
       arg_min(rank, rank_date) FILTER (major > 0) AS first_post_rank,
       arg_min(published_at, rank_date) FILTER (major > 0) AS first_post_at
FROM dated_releases
GROUP BY ecosystem, package
