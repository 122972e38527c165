SELECT * EXCLUDE (month_end) FROM dated_releases
