-- Posts whose lower-cased combined text holds a sarcasm marker anywhere and an exclamation mark.
WITH t AS (
    SELECT row_id AS post_id,
           lower(
               coalesce(CASE WHEN title IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA') THEN NULL ELSE title END, '')
               || ' ' ||
               coalesce(CASE WHEN post_text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#NA') THEN NULL ELSE post_text END, '')
           ) AS low
    FROM raw_posts
)
SELECT post_id,
       EXISTS (SELECT 1 FROM lexicon WHERE kind = 'sarcasm' AND contains(low, term)) AND contains(low, '!') AS sarcasm
FROM t
