WITH subjects AS (
    SELECT struct_pack(ecosystem, phase) AS grp, first_at < TIMESTAMPTZ '2019-01-01 00:00:00+00' AS observed,
           epoch_us(if(observed, latest_at, TIMESTAMPTZ '2020-01-12 00:00:00+00')) - epoch_us(first_at) AS duration_us
    FROM package_summary
)
$survival_of_subjects
