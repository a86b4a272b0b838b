-- Title, one space, body; values equal to a missing marker count as empty.
SELECT row_id AS post_id,
       coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA') THEN NULL ELSE title END, '')
       || ' ' ||
       coalesce(CASE WHEN post_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA') THEN NULL ELSE post_text END, '')
       AS combined_text
FROM raw_posts
