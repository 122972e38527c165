SELECT * FROM phased_edges
QUALIFY row_number() OVER (PARTITION BY ecosystem, source, target ORDER BY rank DESC, requirement DESC) = 1
