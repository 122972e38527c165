WITH members AS (
    SELECT *, 'all' AS cohort FROM package_summary
    UNION ALL SELECT *, 'from_pre' FROM package_summary WHERE pre_releases > 0
    UNION ALL SELECT *, 'crossers' FROM package_summary WHERE pre_releases > 0 AND post_releases > 0
), subjects AS (
    SELECT struct_pack(ecosystem, cohort) AS grp, post_releases > 0 AS observed,
           CASE WHEN pre_releases = 0 THEN 0
                ELSE epoch_us(if(observed, first_post_at, TIMESTAMPTZ '2020-01-12 00:00:00+00'))
                     - epoch_us(first_pre_at) END AS duration_us
    FROM members
)
$survival_of_subjects
