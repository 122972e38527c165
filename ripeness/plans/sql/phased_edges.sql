SELECT *, CASE WHEN i_dev THEN '0.y.z' ELSE '>=1.0.0' END AS target_phase FROM curate_dependencies
