-- Heat-map weight per current post.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
)
SELECT id, 1.0 + CASE WHEN score IS NULL THEN 0.0 ELSE CAST(least(score, 100) AS DOUBLE) / 20.0 END
           + CASE WHEN num_comments IS NULL THEN 0.0 ELSE CAST(least(num_comments, 50) AS DOUBLE) / 10.0 END AS weight
FROM latest
