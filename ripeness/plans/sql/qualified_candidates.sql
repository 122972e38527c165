SELECT *,
       CASE WHEN reached_at BETWEEN TIMESTAMPTZ '2019-01-13 00:00:00+00' AND TIMESTAMPTZ '2019-12-28 00:00:00+00'
                 AND pre_releases >= 2 AND post_releases >= 2 AND dependents >= 5 AND post_dependencies >= 1
                THEN 'crossed'
            WHEN reached_at IS NULL AND pre_releases >= 20 AND dependents >= 50 THEN 'uncrossed' END AS shortlist
FROM candidate_profile
WHERE TIMESTAMPTZ '2019-01-12 00:00:00+00' BETWEEN created_at AND last_release_at
  AND pre_dependencies >= 1 AND shortlist IS NOT NULL
