CASE WHEN nullif(package, '') IS NULL OR nullif(version, '') IS NULL OR published_at IS NULL THEN 'incomplete'
     -- The name families known to have flooded a registry.
     WHEN ecosystem = 'NPM' AND regexp_matches(package,
         '^(@ryancavanaugh/pkg|all-packages-|cool-|neat-|wowdude-|npmdoc-|npmtest-|npm-ghost-)|-cdn$|^ghost-\d+$')
         OR ecosystem = 'Packagist' AND contains(package, '/watch-') THEN 'spam'
     WHEN NOT splits THEN 'non_compliant'
     WHEN misc IS NOT NULL THEN 'prerelease'
     ELSE 'clean' END
