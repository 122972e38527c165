SELECT ecosystem, phase, age_months AS value FROM package_phases WHERE age_us > 0
