-- The winning row of each release in listings, with its two ranks.
SELECT ecosystem, package, version, major, minor, patch,
       row_number() OVER (PARTITION BY ecosystem, package ORDER BY major, minor, patch) AS rank,
       published_at,
       row_number() OVER (PARTITION BY ecosystem, package ORDER BY published_at, major, minor, patch) AS rank_date
FROM (
    SELECT * FROM listings
    QUALIFY row_number() OVER (
        PARTITION BY ecosystem, package, major, minor, patch ORDER BY published_at DESC, version DESC) = 1
)
