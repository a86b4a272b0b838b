-- Brand of each delivered post file (base name without forum_posts_ and .csv) and its record count.
SELECT file_name,
       regexp_replace(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '^forum_posts_', ''), '\.csv$', '') AS brand,
       count(*) AS posts
FROM raw_posts
GROUP BY file_name
