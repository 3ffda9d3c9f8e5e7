-- Distinct relevant posts per community and creation hour, fetches more than 7 days after the hour ignored.
WITH rows AS (
    SELECT s.id, lower(trim(s.subreddit)) AS community,
           CAST(floor(s.created_utc / 3600) * 3600 AS BIGINT) AS start_s, s.fetched_at
    FROM submissions s
    WHERE s.created_utc IS NOT NULL
      AND EXISTS (SELECT 1 FROM term_lists k WHERE k.list = 'keyword'
                  AND contains(lower(coalesce(s.title, '') || ' ' || coalesce(s.selftext, '')), k.term))
)
SELECT community, make_timestamptz(start_s * 1000000) AS window_start, count(DISTINCT id) AS posts
FROM rows
WHERE epoch_us(fetched_at) <= (start_s + 3600 + 604800) * 1000000
GROUP BY community, start_s
