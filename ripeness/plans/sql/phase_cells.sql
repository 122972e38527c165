SELECT *, unnest(['0.y.z', '>=1.0.0']) AS target_phase
FROM (SELECT ecosystem, unnest(['0.y.z', '>=1.0.0']) AS source_phase FROM ecosystems)
