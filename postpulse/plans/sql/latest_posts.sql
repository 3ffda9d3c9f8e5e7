-- Latest fetch per post id (ties: most comments, highest score, then the remaining columns).
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
)
SELECT * FROM latest
