SELECT ecosystem, target_phase, $summary_of_value FROM dependents_values GROUP BY ecosystem, target_phase
