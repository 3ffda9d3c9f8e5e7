-- All fetched rows plus all parsed dump records, duplicates kept.
WITH parsed AS (
    SELECT dump_file, line_no, body,
           CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM dump_lines
),
typed AS (
    SELECT dump_file, line_no, j,
           json_type(j) = 'OBJECT' AND json_type(j, '$.id') = 'VARCHAR' AS valid,
           json_type(j, '$.author') AS author_type,
           CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS id,
           CASE WHEN json_type(j, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                THEN CAST(json_extract(j, '$.created_utc') AS DOUBLE) END AS created_utc,
           CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN json_extract_string(j, '$.title') END AS title,
           CASE WHEN json_type(j, '$.selftext') = 'VARCHAR' THEN json_extract_string(j, '$.selftext') END AS selftext,
           CASE WHEN json_type(j, '$.score') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.score') AS BIGINT) END AS score,
           CASE WHEN json_type(j, '$.num_comments') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, '$.num_comments') AS BIGINT) END AS num_comments,
           CASE WHEN json_type(j, '$.subreddit') = 'VARCHAR' THEN json_extract_string(j, '$.subreddit') END AS subreddit,
           CASE WHEN json_type(j, '$.author') = 'VARCHAR' THEN json_extract_string(j, '$.author') END AS author,
           CASE WHEN json_type(j, '$.permalink') = 'VARCHAR' THEN json_extract_string(j, '$.permalink') END AS permalink,
           CASE WHEN json_type(j, '$.url') = 'VARCHAR' THEN json_extract_string(j, '$.url') END AS url
    FROM parsed
)
SELECT id, created_utc, title, selftext, score, num_comments, subreddit, author, permalink, url, 'fetch' AS source
FROM submissions
UNION ALL
SELECT id, created_utc, title, selftext, score, num_comments, subreddit, author, permalink, url, 'dump' AS source
FROM typed WHERE valid
