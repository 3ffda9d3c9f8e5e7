-- Cleaned full text without stop words per current post.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
stops AS (SELECT list(DISTINCT term) AS s FROM term_lists WHERE list = 'stop'),
cleaned AS (
    SELECT l.id,
       trim(regexp_replace(
           regexp_replace(
               regexp_replace(
                   regexp_replace(
                       regexp_replace(coalesce(l.title, '') || ' ' || coalesce(l.selftext, ''), '(?:http|www)[^\t-\r\x1c-\x20\x{85}\p{Z}]+', '', 'g'),
                       '[^\x00-\x7F]', '', 'g'),
                   '[^A-Za-z0-9_\t-\r\x1c-\x20]', '', 'g'),
               '[0-9]', '', 'g'),
           '[\t-\r\x1c-\x20\x{85}\p{Z}]+', ' ', 'g'), ' ') AS c
    FROM latest l
)
SELECT cleaned.id,
       array_to_string(list_filter(string_split(cleaned.c, ' '),
                                   lambda t: t <> '' AND NOT list_contains(stops.s, lower(t))), ' ') AS cleaned_content
FROM cleaned, stops
