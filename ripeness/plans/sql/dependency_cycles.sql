SELECT l.ecosystem, package, phase, min(there.target) AS cycle_group, count(*) AS group_size
FROM latest_releases l
JOIN paths there ON there.ecosystem = l.ecosystem AND there.source = package
JOIN paths back ON back.ecosystem = l.ecosystem AND back.source = there.target AND back.target = package
GROUP BY ALL
