WITH listings AS (SELECT * FROM judged_releases WHERE outcome = 'clean')
$ranks_of_listings
