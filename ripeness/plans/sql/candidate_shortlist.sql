SELECT ecosystem, shortlist,
       (row_number() OVER (PARTITION BY ecosystem, shortlist ORDER BY dependents DESC, package))::INTEGER AS place,
       * EXCLUDE (ecosystem, shortlist)
FROM qualified_candidates
QUALIFY place <= 5
