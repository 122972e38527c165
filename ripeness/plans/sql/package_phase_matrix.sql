WITH placed AS (
    SELECT ecosystem, true AS is_source, source_phase AS from_phase, min(target_phase) AS to_phase
    FROM current_edges GROUP BY ecosystem, source, source_phase
    UNION ALL
    SELECT ecosystem, false, max(source_phase), first(target_phase ORDER BY source, requirement)
    FROM current_edges GROUP BY ecosystem, target
)
SELECT ecosystem, source_phase, target_phase,
       count(*) FILTER (is_source AND from_phase = source_phase AND to_phase = target_phase) AS sources,
       sources / count(*) FILTER (is_source) AS source_share,
       count(*) FILTER (NOT is_source AND from_phase = source_phase AND to_phase = target_phase) AS targets,
       targets / count(*) FILTER (NOT is_source) AS target_share
FROM placed JOIN phase_cells USING (ecosystem)
GROUP BY ecosystem, source_phase, target_phase
