-- Posts whose combined text has two consecutive exclamation marks.
WITH t AS (
    SELECT row_id AS post_id,
           coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA') THEN NULL ELSE title END, '')
           || ' ' ||
           coalesce(CASE WHEN post_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA') THEN NULL ELSE post_text END, '') AS txt
    FROM raw_posts
)
SELECT post_id, contains(txt, '!!') AS exclam_strong FROM t
