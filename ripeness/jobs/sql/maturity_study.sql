SELECT ecosystem, packages,
       (SELECT avg((major = 0)::INTEGER) FROM latest_releases t WHERE t.ecosystem = b.ecosystem) AS pre_share,
       (SELECT avg(is_active::INTEGER) FROM latest_releases t WHERE t.ecosystem = b.ecosystem) AS active_share,
       crossed_share,
       (SELECT survival FROM time_to_stable_readings t
        WHERE t.ecosystem = b.ecosystem AND cohort = 'from_pre' AND months = 12) AS still_pre_12m,
       (SELECT median(delay_days) FROM phase_spans t
        WHERE t.ecosystem = b.ecosystem AND phase = '0.y.z') AS pre_delay_days,
       (SELECT median(delay_days) FROM phase_spans t
        WHERE t.ecosystem = b.ecosystem AND phase <> '0.y.z') AS post_delay_days,
       (SELECT avg((target_phase = '0.y.z')::INTEGER) FROM current_edges t
        WHERE t.ecosystem = b.ecosystem) AS pre_target_share,
       (SELECT share FROM repository_coverage t WHERE t.ecosystem = b.ecosystem AND phase = 'all') AS repository_share
FROM barrier_classes b
