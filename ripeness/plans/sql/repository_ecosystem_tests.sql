WITH wanted AS (
    SELECT *, unnest(['stars', 'forks', 'contributors', 'dependent_projects', 'issues', 'size_mb']) AS metric
    FROM ecosystem_pairs
), sample AS (
    SELECT struct_pack(w.metric, ecosystem_a, ecosystem_b) AS grp, value, ecosystem = ecosystem_a AS in_a
    FROM wanted w LEFT JOIN repository_values v ON v.metric = w.metric AND ecosystem IN (ecosystem_a, ecosystem_b)
)
$rank_test_of_sample
