SELECT ecosystem, shortlist, packages, count(package) AS candidates, candidates / packages AS share
FROM (
    SELECT ecosystem, count(*) AS packages, unnest(['crossed', 'uncrossed']) AS shortlist
    FROM candidate_profile GROUP BY ecosystem
)
LEFT JOIN qualified_candidates USING (ecosystem, shortlist)
GROUP BY ecosystem, shortlist, packages
