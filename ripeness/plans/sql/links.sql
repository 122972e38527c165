SELECT DISTINCT e.ecosystem, source, target
FROM current_edges e SEMI JOIN latest_releases l ON l.ecosystem = e.ecosystem AND l.package = e.target
WHERE source <> target
