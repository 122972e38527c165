SELECT * FROM raw_repositories SEMI JOIN curate_releases USING (ecosystem, package)
WHERE COLUMNS(*) IS NOT NULL
