WITH sample AS (
    SELECT struct_pack(ecosystem) AS grp, if(age_us > 0, age_us, NULL) AS value, phase = '0.y.z' AS in_a
    FROM package_phases
)
$rank_test_of_sample
