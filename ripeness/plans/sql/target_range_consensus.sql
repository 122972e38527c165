WITH required AS (
    SELECT DISTINCT ecosystem, target, requirement, lo, hi
    FROM current_edges JOIN admitted_intervals USING (ecosystem, requirement)
), sizes AS (
    SELECT ecosystem, target, count(DISTINCT source) AS dependents, count(DISTINCT requirement) AS requirements
    FROM current_edges SEMI JOIN admitted_intervals USING (ecosystem, requirement)
    GROUP BY ALL
), tested AS (
    SELECT ecosystem, target, probe, count(*) FILTER (lo <= probe AND probe < hi) AS accepting,
           unnest(['all', 'any']) AS voters, unnest([accepting = requirements, accepting > 0]) AS accepted
    FROM (SELECT DISTINCT ecosystem, target, unnest([lo, hi]) AS probe FROM required)
    JOIN required USING (ecosystem, target) JOIN sizes USING (ecosystem, target)
    GROUP BY ecosystem, target, probe, requirements
), changes AS (
    SELECT * FROM tested
    QUALIFY accepted <> lag(accepted, 1, false) OVER (PARTITION BY ecosystem, target, voters ORDER BY probe)
), stretches AS (
    SELECT *, probe AS lo, lead(probe) OVER (PARTITION BY ecosystem, target, voters ORDER BY probe) AS hi
    FROM changes QUALIFY accepted
)
SELECT ecosystem, target, dependents, requirements,
       coalesce($intervals_text FILTER (voters = 'all'), 'empty') AS accepted_by_all,
       $intervals_text FILTER (voters = 'any') AS accepted_by_any
FROM sizes JOIN stretches USING (ecosystem, target)
GROUP BY ecosystem, target, dependents, requirements
