WITH listings AS (
    SELECT * FROM judged_releases WHERE outcome = 'clean' UNION ALL BY NAME SELECT * FROM clean_events
)
SELECT ecosystem, package, major, minor, patch, merged.version, merged.published_at, merged.rank, merged.rank_date,
       CASE WHEN stored.rank IS NULL THEN 'inserted'
            WHEN stored.version <> merged.version OR stored.published_at <> merged.published_at THEN 'replaced'
            WHEN stored.rank <> merged.rank OR stored.rank_date <> merged.rank_date THEN 'reranked'
            ELSE 'unchanged' END AS change
FROM ($ranks_of_listings) merged
LEFT JOIN curate_releases stored USING (ecosystem, package, major, minor, patch)
