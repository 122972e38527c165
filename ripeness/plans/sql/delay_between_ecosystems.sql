WITH sample AS (
    SELECT struct_pack(ecosystem_a, ecosystem_b) AS grp, delay_days AS value, ecosystem = ecosystem_a AS in_a
    FROM ecosystem_pairs LEFT JOIN phase_spans ON ecosystem IN (ecosystem_a, ecosystem_b)
)
$rank_test_of_sample
