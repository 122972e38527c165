SELECT ecosystem, cell.source_phase, cell.target_phase,
       count(*) FILTER (e.source_phase = cell.source_phase AND e.target_phase = cell.target_phase) AS edges,
       edges / count(*) AS share
FROM current_edges e JOIN phase_cells cell USING (ecosystem)
GROUP BY ecosystem, cell.source_phase, cell.target_phase
