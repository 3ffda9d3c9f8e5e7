-- Engagement and relevance rates per community.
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
flagged AS (
    SELECT l.id, l.subreddit, l.score, l.num_comments, l.created_utc,
           lower(trim(l.subreddit)) AS community,
           coalesce(list(kw.term ORDER BY kw.position) FILTER (WHERE kw.term IS NOT NULL), []::VARCHAR[]) AS matched_keywords
    FROM latest l LEFT JOIN kw ON contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), kw.term)
    GROUP BY ALL
),
totals AS (
    SELECT community, count(*) AS total_posts_found,
           count(*) FILTER (WHERE len(matched_keywords) > 0) AS relevant_posts,
           CAST(coalesce(sum(CASE WHEN len(matched_keywords) > 0 THEN coalesce(score, 0) ELSE 0 END), 0) AS BIGINT) AS total_likes,
           CAST(coalesce(sum(CASE WHEN len(matched_keywords) > 0 THEN coalesce(num_comments, 0) ELSE 0 END), 0) AS BIGINT) AS total_comments
    FROM flagged GROUP BY community
)
SELECT community,
       CASE WHEN total_posts_found > 0 THEN CAST(total_likes + total_comments AS DOUBLE) / total_posts_found ELSE 0.0 END AS engagement_rate,
       CASE WHEN total_posts_found > 0 THEN CAST(relevant_posts AS DOUBLE) / total_posts_found * 100.0 ELSE 0.0 END AS relevance_rate
FROM totals
