-- One record per post address: the latest fetch (then the largest record number), with the fetch count.
SELECT post_url,
       arg_max_null(row_id, (fetched_at, row_id)) AS post_id,
       arg_max_null(post_text, (fetched_at, row_id)) AS post_text,
       max(fetched_at) AS fetched_at,
       count(*) AS fetches
FROM raw_posts
GROUP BY post_url
