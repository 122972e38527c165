SELECT ecosystem, start_year, split_part(initial_version, '-', 1) AS initial_version,
       sum(packages)::BIGINT AS packages, sum(share) AS share
FROM initial_version_mix
GROUP BY ALL
