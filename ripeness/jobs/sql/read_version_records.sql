SELECT record_id,
       CASE WHEN texts IS NULL THEN 'malformed'
            WHEN texts[5] IS NOT NULL AND moments[5] IS NULL THEN 'bad_value' ELSE 'ok' END AS status,
       texts[2] AS platform, texts[3] AS package, texts[4] AS version, moments[5] AS published_at
FROM record_fields
WHERE file_kind = 'versions'
