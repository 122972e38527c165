WITH kept AS (
    SELECT * FROM dated_edges WHERE i_dev
    QUALIFY row_number() OVER (
        PARTITION BY ecosystem, source, target, month_end ORDER BY rank DESC, requirement DESC) = 1
)
SELECT ecosystem, month_end, count(DISTINCT source) AS sources, count(source) AS edges,
       avg(i_patch::INTEGER) AS patch_share, avg(i_minor::INTEGER) AS minor_share
FROM (SELECT ecosystem, $each_month AS month_end FROM kept GROUP BY ecosystem)
LEFT JOIN kept USING (ecosystem, month_end)
GROUP BY ecosystem, month_end
