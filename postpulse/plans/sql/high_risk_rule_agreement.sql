-- Posts by (high-risk rule fired, annotators' majority risk label).
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
hr AS (SELECT DISTINCT term FROM term_lists WHERE list = 'high_risk'),
rule AS (
    SELECT l.id, EXISTS (SELECT 1 FROM hr WHERE contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), hr.term)) AS rule_high_risk FROM latest l
),
lab AS (
    SELECT post_id, annotator_id, risk_label FROM annotations WHERE risk_label IS NOT NULL
    QUALIFY annotated_at = max(annotated_at) OVER (PARTITION BY post_id, annotator_id)
),
per_annotator AS (
    SELECT post_id, annotator_id, min(risk_label) AS label FROM lab
    GROUP BY ALL HAVING count(DISTINCT risk_label) = 1
),
votes AS (SELECT post_id, label, count(*) AS v FROM per_annotator GROUP BY ALL),
majority AS (
    SELECT post_id, label FROM votes
    QUALIFY v = max(v) OVER (PARTITION BY post_id) AND count(*) OVER (PARTITION BY post_id, v) = 1
)
SELECT r.rule_high_risk, m.label AS majority_label, count(*) AS posts
FROM majority m JOIN rule r ON r.id = m.post_id
GROUP BY ALL
