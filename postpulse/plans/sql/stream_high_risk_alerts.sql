-- One alert per post: its earliest fetch containing a high-risk term.
WITH alerting AS (
    SELECT s.id, s.fetched_at, lower(trim(s.subreddit)) AS community
    FROM submissions s
    WHERE EXISTS (SELECT 1 FROM term_lists h WHERE h.list = 'high_risk'
                  AND contains(lower(coalesce(s.title, '') || ' ' || coalesce(s.selftext, '')), h.term))
)
SELECT id, arg_min(community, (fetched_at, community)) AS community, min(fetched_at) AS alert_at
FROM alerting GROUP BY id
