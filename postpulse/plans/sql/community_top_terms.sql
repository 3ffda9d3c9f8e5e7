-- Ten terms with the largest summed weight per community.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
stops AS (SELECT DISTINCT term FROM term_lists WHERE list = 'stop'),
toks AS (
    SELECT l.id, lower(trim(l.subreddit)) AS community,
           unnest(regexp_extract_all(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), '[\p{L}\p{N}_]{2,}')) AS term
    FROM latest l
),
tf AS (
    SELECT id, community, term, count(*) AS tf FROM toks
    WHERE term NOT IN (SELECT term FROM stops) GROUP BY ALL
),
vocab AS (
    SELECT term, CAST(sum(tf) AS BIGINT) AS total_count, count(*) AS doc_freq,
           ln((1 + (SELECT count(*) FROM latest)) / (1 + count(*))) + 1 AS idf
    FROM tf GROUP BY term ORDER BY total_count DESC, term LIMIT 5000
),
weights AS (
    SELECT tf.id, tf.community, tf.term,
           tf.tf * v.idf / sqrt(sum((tf.tf * v.idf) * (tf.tf * v.idf)) OVER (PARTITION BY tf.id)) AS weight
    FROM tf JOIN vocab v USING (term)
),
sums AS (SELECT community, term, sum(weight) AS total_weight FROM weights GROUP BY ALL)
SELECT community, CAST(term_rank AS INTEGER) AS term_rank, term, total_weight FROM (
    SELECT *, row_number() OVER (PARTITION BY community ORDER BY total_weight DESC, term) AS term_rank FROM sums)
WHERE term_rank <= 10
