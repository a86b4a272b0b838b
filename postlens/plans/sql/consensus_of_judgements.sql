-- Latest valid judgement per post and annotator, then the majority label per post (null on a tie).
WITH clean AS (
    SELECT row_id AS post_id, annotator, lower(trim(label)) AS label, labeled_at
    FROM sentiment_labels
    WHERE lower(trim(label)) IN ('positive', 'neutral', 'negative')
),
latest AS (
    SELECT post_id, annotator, label,
           row_number() OVER (PARTITION BY post_id, annotator ORDER BY labeled_at DESC, label ASC) AS rn
    FROM clean
),
votes AS (
    SELECT post_id, label, count(*) AS n FROM latest WHERE rn = 1 GROUP BY post_id, label
),
ranked AS (
    SELECT post_id, label, n,
           max(n) OVER (PARTITION BY post_id) AS top,
           sum(n) OVER (PARTITION BY post_id) AS total,
           count(*) OVER (PARTITION BY post_id) AS labels
    FROM votes
)
SELECT post_id,
       CASE WHEN count(*) FILTER (WHERE n = top) = 1 THEN max(label) FILTER (WHERE n = top) END AS label,
       CAST(max(total) AS INTEGER) AS votes,
       max(labels) = 1 AS unanimous
FROM ranked
GROUP BY post_id
