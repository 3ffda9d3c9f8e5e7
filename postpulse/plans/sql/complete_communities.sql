-- Statistics for every community on watchlist 'wide', zeros for those without posts.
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
req AS (
    SELECT lower(trim(community)) AS key, arg_min(trim(community), position) AS subreddit
    FROM watchlists WHERE watchlist = 'wide' GROUP BY key
),
flagged AS (
    SELECT lower(trim(l.subreddit)) AS key, l.id, l.score, l.num_comments,
           coalesce(list(kw.term ORDER BY kw.position) FILTER (WHERE kw.term IS NOT NULL), []::VARCHAR[]) AS mk
    FROM latest l LEFT JOIN kw ON contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), kw.term)
    GROUP BY ALL
),
totals AS (
    SELECT key, count(*) AS found, count(*) FILTER (WHERE len(mk) > 0) AS rel,
           sum(CASE WHEN len(mk) > 0 THEN coalesce(score, 0) ELSE 0 END) AS likes,
           sum(CASE WHEN len(mk) > 0 THEN coalesce(num_comments, 0) ELSE 0 END) AS comments
    FROM flagged GROUP BY key
),
kc AS (
    SELECT key, keyword, count(*) AS posts
    FROM (SELECT key, unnest(mk) AS keyword FROM flagged) GROUP BY ALL
),
ranked AS (
    SELECT kc.*, row_number() OVER (PARTITION BY kc.key ORDER BY kc.posts DESC, kw.position) AS r
    FROM kc JOIN kw ON kw.term = kc.keyword
),
tk AS (
    SELECT key, string_agg(keyword || '(' || posts || ')', ', ' ORDER BY r) FILTER (WHERE r <= 5) AS top
    FROM ranked GROUP BY key
)
SELECT req.subreddit,
       CAST(coalesce(found, 0) AS BIGINT) AS total_posts_found,
       CAST(coalesce(rel, 0) AS BIGINT) AS relevant_posts,
       CAST(coalesce(likes, 0) AS BIGINT) AS total_likes,
       CAST(coalesce(comments, 0) AS BIGINT) AS total_comments,
       CASE WHEN coalesce(found, 0) > 0 THEN CAST(likes + comments AS DOUBLE) / found ELSE 0.0 END AS engagement_rate,
       CASE WHEN coalesce(found, 0) > 0 THEN CAST(rel AS DOUBLE) / found * 100.0 ELSE 0.0 END AS relevance_rate,
       coalesce(top, '') AS top_keywords
FROM req LEFT JOIN totals USING (key) LEFT JOIN tk USING (key)
