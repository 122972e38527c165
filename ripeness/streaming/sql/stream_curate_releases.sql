SELECT ecosystem, package, major, minor, patch, last(version ORDER BY published_at, version) AS version,
       max(published_at) AS published_at, min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM clean_events
GROUP BY ecosystem, package, major, minor, patch
