-- Top 100 current posts per community by time-decayed score.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
scored AS (
    SELECT id, lower(trim(subreddit)) AS community,
           sign(CAST(coalesce(score, 0) AS DOUBLE)) * log10(greatest(abs(CAST(coalesce(score, 0) AS DOUBLE)), 1.0))
             + created_utc / 45000.0 AS hot_score
    FROM latest WHERE created_utc IS NOT NULL
)
SELECT * FROM (
    SELECT id, community, hot_score,
           CAST(row_number() OVER (PARTITION BY community ORDER BY hot_score DESC, id) AS INTEGER) AS listing_rank
    FROM scored)
WHERE listing_rank <= 100
