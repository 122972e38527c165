WITH sample AS (SELECT struct_pack(ecosystem) AS grp, value, phase = '0.y.z' AS in_a FROM dependents_per_age)
$rank_test_of_sample
