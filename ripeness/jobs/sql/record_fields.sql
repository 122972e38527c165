-- The fields of each record as text, as timestamps and as counts; all null if the record is malformed.
WITH split AS (
    SELECT *, regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1) AS raw FROM dump_records
)
SELECT record_id, file_kind,
       CASE WHEN array_to_string(raw, ',') = csv_text
                 AND len(raw) = CASE file_kind WHEN 'versions' THEN 6 WHEN 'dependencies' THEN 9 ELSE 15 END
            THEN list_transform(raw, lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) END AS texts,
       list_transform(texts, lambda f: CASE
           WHEN regexp_full_match(f, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d( UTC)?') AND f[1:4] <> '0000'
           THEN try_cast(f[1:19] || '+00' AS TIMESTAMPTZ) END) AS moments,
       list_transform(texts, lambda f: try_cast(regexp_extract(f, '^(-?\d+)(\.0)?$', 1) AS BIGINT)) AS counts
FROM split
