SELECT *, $version_parts FROM feed_events WHERE $release_outcome = 'clean'
