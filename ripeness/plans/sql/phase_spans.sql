SELECT * EXCLUDE (age_us) FROM package_phases
