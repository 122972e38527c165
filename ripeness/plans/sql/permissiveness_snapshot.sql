SELECT ecosystem, target_phase, count(*) AS edges, avg(i_major::INTEGER) AS major_share,
       avg((i_minor AND NOT i_major)::INTEGER) AS minor_share,
       avg((i_patch AND NOT (i_minor OR i_major))::INTEGER) AS patch_share
FROM last_edge_per_pair
GROUP BY ALL
