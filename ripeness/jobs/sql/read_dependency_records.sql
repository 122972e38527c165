SELECT record_id, if(texts IS NULL, 'malformed', 'ok') AS status, texts[2] AS platform, texts[3] AS source,
       texts[4] AS version, texts[5] AS target, texts[7] AS kind, texts[9] AS requirement, texts[6] AS target_platform
FROM record_fields
WHERE file_kind = 'dependencies'
