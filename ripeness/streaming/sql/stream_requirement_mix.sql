SELECT ecosystem, target_phase,
       ['nothing', 'major', 'minor', 'patch', 'pinned'][list_position([i_empty, i_major, i_minor, i_patch, true], true)]
           AS accepts,
       count(*) AS edges
FROM phased_edges
GROUP BY ALL
