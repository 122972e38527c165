SELECT e.ecosystem, source, e.version, target, requirement, l.phase AS source_phase, target_phase
FROM phased_edges e JOIN latest_releases l ON l.ecosystem = e.ecosystem AND l.package = e.source AND l.rank = e.rank
