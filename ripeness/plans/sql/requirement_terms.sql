-- The terms of every well-formed requirement. Blank text admits everything.
WITH syntax(ecosystem, operator, prefix, component, tag, between_terms, between_alternatives) AS (
    VALUES ('Cargo', '(?:[<>]=?|[=~^])?', '', '(?:\d+|\*)', '(?:\s*-\s*[0-9A-Za-z.-]+)?', '\s*,\s*', NULL),
           ('Rubygems', '(?:[<>!]=|~>|[<>=])?', '', '\d+', '(?:\s*-\s*[0-9A-Za-z.-]+)?', '\s*,\s*', NULL),
           ('Packagist', '(?:[<>!]=|[<>=~^])?', '(?:[vV]\s*)?', '(?:\d+|\*)', '[0-9A-Za-z@.-]*', '\s*,?\s*', '\|\|?'),
           ('NPM', '(?:[<>]=?|[=~^])?', '(?:[vV]\s*)?', '(?:[1-9]\d*|[0xX*])',
            '(?:-[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*)?(?:\+[0-9A-Za-z-]+(?:\.[0-9A-Za-z-]+)*)?', '\s+', '\|\|')
), patterns AS (
    SELECT *, format('{0}({1})(?:\s*\.\s*({1})(?:\s*\.\s*({1}){2})?)?', prefix, component, tag) AS version,
           CASE WHEN between_alternatives IS NOT NULL THEN version || '\s+-\s+' || version END AS span,
           concat_ws('|', span, '(?:' || rtrim(operator, '?') || '\s*)?' || version) AS any_term
    FROM syntax
), alternatives AS (
    SELECT *, unnest(CASE WHEN regexp_full_match(requirement, '\s*') THEN ['>=0.0.0']
                          WHEN between_alternatives IS NULL THEN [requirement]
                          ELSE regexp_split_to_array(requirement, between_alternatives) END) AS alternative
    FROM (SELECT DISTINCT platform AS ecosystem, requirement FROM dump_dependencies WHERE requirement IS NOT NULL)
    JOIN patterns USING (ecosystem)
), terms AS (
    SELECT *, len(regexp_extract_all(alternative, any_term)) AS term_count,
           unnest(regexp_extract_all(alternative, any_term)) AS term
    FROM (
        SELECT * FROM alternatives
        QUALIFY bool_and(NOT contains(alternative, '#') AND regexp_full_match(
            regexp_replace(alternative, any_term, '#', 'g'), '\s*#(' || between_terms || '#)*\s*'
        )) OVER (PARTITION BY ecosystem, requirement)
    )
)
SELECT ecosystem, requirement, alternative, term_count, regexp_extract(term, '^[<>=!~^]*') AS operator,
       list_filter([regexp_extract(term, version, 1), regexp_extract(term, version, 2),
                    regexp_extract(term, version, 3)], lambda part: part <> '') AS parts,
       list_filter([regexp_extract(term, span, 4), regexp_extract(term, span, 5),
                    regexp_extract(term, span, 6)], lambda part: part <> '') AS through
FROM terms
