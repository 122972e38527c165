SELECT e.*, r.published_at, r.month_end
FROM phased_edges e JOIN dated_releases r ON r.ecosystem = e.ecosystem AND r.package = e.source AND r.rank = e.rank
