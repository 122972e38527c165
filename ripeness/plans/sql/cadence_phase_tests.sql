WITH sample AS (SELECT struct_pack(ecosystem, metric) AS grp, value, phase = '0.y.z' AS in_a FROM cadence_values)
$rank_test_of_sample
