-- Posts containing each keyword per ISO week (Monday, UTC).
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
kw AS (SELECT term, min(position) AS position FROM term_lists WHERE list = 'keyword' GROUP BY term),
days AS (
    SELECT l.id, DATE '1970-01-01' + CAST(floor(l.created_utc / 86400) AS INTEGER) AS day, lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')) AS t
    FROM latest l WHERE l.created_utc IS NOT NULL
)
SELECT CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week, kw.term AS keyword, count(*) AS posts
FROM days JOIN kw ON contains(days.t, kw.term)
GROUP BY ALL
