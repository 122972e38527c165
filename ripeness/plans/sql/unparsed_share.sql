SELECT coalesce(ecosystem, 'all') AS ecosystem, count(*) AS edges, count(*) FILTER (NOT i_empty) AS parsed,
       count(*) FILTER (i_empty) AS unparsed, unparsed / edges AS share
FROM last_edge_per_source
GROUP BY ROLLUP (last_edge_per_source.ecosystem)
HAVING edges > 0
