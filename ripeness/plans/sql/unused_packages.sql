SELECT ecosystem, phase, count(*) AS packages, count(*) FILTER (is_used) AS used, used / packages AS used_share,
       1 - used_share AS unused_share
FROM usage_entries
GROUP BY ecosystem, phase
