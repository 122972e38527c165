-- The Kaplan-Meier curve for each struct grp of subjects(grp, duration_us, observed).
SELECT grp.*, duration_us, duration_us / 2592e9 AS months, at_risk, events, censored,
       product(1 - events / at_risk) OVER (PARTITION BY grp ORDER BY duration_us) AS survival
FROM (
    SELECT grp, duration_us, count(*) FILTER (observed) AS events, count(*) FILTER (NOT observed) AS censored,
           (sum(count(*)) OVER (PARTITION BY grp ORDER BY duration_us DESC))::BIGINT AS at_risk
    FROM subjects
    GROUP BY grp, duration_us
)
