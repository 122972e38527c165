WITH targets AS (
    SELECT ecosystem, count(DISTINCT source) FILTER (i_dev) AS pre, count(DISTINCT source) FILTER (NOT i_dev) AS post
    FROM curate_dependencies
    GROUP BY ecosystem, target
    HAVING pre > 0 AND post > 0
)
SELECT ecosystem, metric, $summary_of_value
FROM (
    SELECT ecosystem, unnest(['pre', 'post', 'difference', 'more_pre']) AS metric,
           unnest([pre, post, pre - post, (pre > post)::BIGINT]) AS value
    FROM targets
)
GROUP BY ecosystem, metric
