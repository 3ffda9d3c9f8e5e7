-- Distinct high-risk and moderate terms found per current post.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
)
SELECT l.id,
       CAST((SELECT count(DISTINCT term) FROM term_lists t WHERE t.list = 'high_risk' AND contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), t.term)) AS INTEGER) AS high_risk_matches,
       CAST((SELECT count(DISTINCT term) FROM term_lists t WHERE t.list = 'moderate' AND contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), t.term)) AS INTEGER) AS moderate_concern_matches
FROM latest l
