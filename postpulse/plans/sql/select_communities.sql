-- Current posts of the communities on watchlist 'default'.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
req AS (
    SELECT lower(trim(community)) AS key, arg_min(trim(community), position) AS requested
    FROM watchlists WHERE watchlist = 'default' GROUP BY key
)
SELECT l.id, l.subreddit, r.requested FROM latest l JOIN req r ON lower(trim(l.subreddit)) = r.key
