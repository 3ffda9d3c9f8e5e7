-- The extract stage's post table: watchlist 'default', week before 2025-01-01, top 100 by score, relevant posts.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
req AS (SELECT lower(trim(community)) AS key FROM watchlists WHERE watchlist = 'default' GROUP BY key),
listed AS (
    SELECT l.*, row_number() OVER (PARTITION BY lower(trim(l.subreddit)) ORDER BY l.score DESC NULLS LAST, l.id) AS r
    FROM latest l JOIN req ON lower(trim(l.subreddit)) = req.key
    WHERE l.created_utc > 1735689600 - 604800 AND l.created_utc <= 1735689600
    QUALIFY r <= 100
),
rel AS (
    SELECT l.* FROM listed l
    WHERE EXISTS (SELECT 1 FROM term_lists k WHERE k.list = 'keyword' AND contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), k.term))
),
stops AS (SELECT list(DISTINCT term) AS s FROM term_lists WHERE list = 'stop'),
extracted AS (
    SELECT l.id AS post_id, make_timestamptz(CAST(l.created_utc * 1000000 AS BIGINT)) AS timestamp,
           coalesce(l.title, '') AS title, coalesce(l.selftext, '') AS content, l.score AS likes,
           l.num_comments AS comments, l.subreddit, coalesce(l.author, '[deleted]') AS author, l.permalink, l.url,
           array_to_string(list_filter(string_split(
       trim(regexp_replace(
           regexp_replace(
               regexp_replace(
                   regexp_replace(
                       regexp_replace(coalesce(l.title, '') || ' ' || coalesce(l.selftext, ''), '(?:http|www)[^\t-\r\x1c-\x20\x{85}\p{Z}]+', '', 'g'),
                       '[^\x00-\x7F]', '', 'g'),
                   '[^A-Za-z0-9_\t-\r\x1c-\x20]', '', 'g'),
               '[0-9]', '', 'g'),
           '[\t-\r\x1c-\x20\x{85}\p{Z}]+', ' ', 'g'), ' '), ' '),
               lambda x: x <> '' AND NOT list_contains(stops.s, lower(x))), ' ') AS cleaned_content
    FROM rel l, stops
)
SELECT * FROM extracted
