-- Current posts containing a high-risk term, with the terms in list order.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
hr AS (SELECT term, min(position) AS position FROM term_lists WHERE list = 'high_risk' GROUP BY term)
SELECT l.id, l.subreddit, l.created_utc, list(hr.term ORDER BY hr.position) AS matched_terms
FROM latest l JOIN hr ON contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), hr.term)
GROUP BY l.id, l.subreddit, l.created_utc
