-- Distinct non-null sources (missing markers nulled) and brands (from the file name), ranked in code-point order per facet.
WITH posts AS (
    SELECT CASE WHEN source IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA') THEN NULL ELSE source END AS source,
           regexp_replace(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '^forum_posts_', ''), '\.csv$', '') AS brand
    FROM raw_posts
),
facets AS (
    SELECT DISTINCT 'source' AS facet, source AS value FROM posts WHERE source IS NOT NULL
    UNION
    SELECT DISTINCT 'brand', brand FROM posts WHERE brand IS NOT NULL
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS ord
FROM facets
