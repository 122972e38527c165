WITH sample AS (SELECT struct_pack(ecosystem, phase) AS grp, value FROM dependents_per_age)
$box_of_sample
