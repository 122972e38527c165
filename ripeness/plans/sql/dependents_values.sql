SELECT ecosystem, target_phase, count(*) AS value FROM last_edge_per_source GROUP BY ecosystem, target, target_phase
