SELECT ecosystem, phase, $summary_of_value FROM age_values GROUP BY ecosystem, phase
