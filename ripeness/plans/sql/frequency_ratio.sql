WITH sample AS (
    SELECT struct_pack(ecosystem) AS grp, pre.delay_days / post.delay_days AS value
    FROM phase_spans pre JOIN phase_spans post USING (ecosystem, package)
    WHERE pre.phase = '0.y.z' AND post.phase = '>=1.0.0' AND pre.delay_days > 0 AND post.delay_days > 0
), sides AS (
    SELECT grp.ecosystem, count(*) FILTER (value >= 1) AS faster, count(*) FILTER (value < 1) AS slower
    FROM sample GROUP BY ALL
)
SELECT *, faster / n AS faster_share, slower / n AS slower_share
FROM ($box_of_sample) JOIN sides USING (ecosystem)
