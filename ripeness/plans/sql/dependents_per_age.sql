SELECT p.ecosystem, phase, count(DISTINCT source) * 2592e9 / age_us AS value
FROM package_phases p JOIN phased_edges e ON e.ecosystem = p.ecosystem AND target = package AND target_phase = phase
WHERE age_us > 0
GROUP BY p.ecosystem, package, phase, age_us
