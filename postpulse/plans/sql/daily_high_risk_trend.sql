-- Posts, relevant posts and high-risk posts per community and UTC day.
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
hr AS (SELECT DISTINCT term FROM term_lists WHERE list = 'high_risk'),
flags AS (
    SELECT l.id, lower(trim(l.subreddit)) AS community,
           DATE '1970-01-01' + CAST(floor(l.created_utc / 86400) AS INTEGER) AS day,
           EXISTS (SELECT 1 FROM kw WHERE contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), kw.term)) AS relevant,
           EXISTS (SELECT 1 FROM hr WHERE contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), hr.term)) AS high_risk
    FROM latest l WHERE l.created_utc IS NOT NULL
)
SELECT community, day, count(*) AS posts, count(*) FILTER (WHERE relevant) AS relevant_posts,
       count(*) FILTER (WHERE high_risk) AS high_risk_posts
FROM flags GROUP BY community, day
