SELECT record_id,
       CASE WHEN texts IS NULL THEN 'malformed'
            WHEN texts[9] IS NOT NULL AND moments[9] IS NULL
                 OR list_count(texts[5:6] || texts[10:15]) > list_count(counts[5:6] || counts[10:15]) THEN 'bad_value'
            ELSE 'ok' END AS status,
       texts[2] AS platform, texts[3] AS package, texts[7] AS host, texts[8] AS repository, moments[9] AS created_at,
       counts[5] AS dependent_packages, counts[6] AS dependent_projects, counts[11] AS stars, counts[12] AS forks,
       counts[14] AS watchers, counts[13] AS issues, counts[15] AS contributors, counts[10] AS size_kb
FROM record_fields
WHERE file_kind = 'projects'
