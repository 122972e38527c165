SELECT * FROM phased_edges
QUALIFY row_number() OVER (PARTITION BY ecosystem, source ORDER BY rank DESC, target DESC, requirement DESC) = 1
