SELECT ecosystem, phase, unnest(['delay_days', 'releases']) AS metric, unnest([delay_days, releases]) AS value
FROM phase_spans
WHERE releases > 1
