-- Distinct mentioned names.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
txt AS (
    SELECT l.id, lower(trim(l.subreddit)) AS community, l.score, l.num_comments,
           coalesce(l.title, '') || ' ' || coalesce(l.selftext, '') AS t
    FROM latest l
),
tk AS (
    SELECT id, regexp_extract_all(t, '[\p{L}\p{N}]+') AS toks,
           CASE WHEN regexp_matches(t, '^[\p{L}\p{N}]') THEN regexp_extract_all(t, '[^\p{L}\p{N}]+')
                ELSE list_slice(regexp_extract_all(t, '[^\p{L}\p{N}]+'), 2, 2147483647) END AS seps
    FROM txt
),
names AS (
    SELECT DISTINCT array_to_string(regexp_extract_all(name, '[\p{L}\p{N}]+'), ' ') AS key,
           len(regexp_extract_all(name, '[\p{L}\p{N}]+')) AS n
    FROM gazetteer WHERE len(regexp_extract_all(name, '[\p{L}\p{N}]+')) > 0
),
lens AS (SELECT DISTINCT n FROM names),
cands AS (
    SELECT tk.id, r.i - 1 AS position, r.i + lens.n - 2 AS last_token,
           array_to_string(tk.toks[r.i : r.i + lens.n - 1], ' ') AS key,
           array_to_string(list_transform(range(r.i, r.i + lens.n),
               lambda k: tk.toks[k] || CASE WHEN k < r.i + lens.n - 1 THEN tk.seps[k] ELSE '' END), '') AS location
    FROM tk, unnest(range(1, len(tk.toks) + 1)) AS r(i), lens
    WHERE r.i + lens.n - 1 <= len(tk.toks)
),
mentions AS (
    SELECT c.id, CAST(c.position AS INTEGER) AS position, c.location
    FROM cands c JOIN names USING (key)
    QUALIFY coalesce(max(c.last_token) OVER (PARTITION BY c.id ORDER BY c.position, c.last_token DESC
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), -1) < c.last_token
),
geocodable AS (
    SELECT DISTINCT trim(location) AS location FROM mentions
    WHERE lower(trim(location)) NOT IN (SELECT term FROM term_lists WHERE list = 'generic_place')
),
best AS (
    SELECT lower(name) AS lkey, arg_max(place_id, (importance, -place_id)) AS place_id
    FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY lkey
),
geocoded AS (
    SELECT g.location, b.place_id, z.latitude, z.longitude, z.full_address
    FROM geocodable g JOIN best b ON lower(g.location) = b.lkey JOIN gazetteer z ON z.place_id = b.place_id
),
counts AS (SELECT location, count(*) AS mentions FROM mentions GROUP BY location),
weights AS (
    SELECT id, 1.0 + CASE WHEN score IS NULL THEN 0.0 ELSE CAST(least(score, 100) AS DOUBLE) / 20.0 END
               + CASE WHEN num_comments IS NULL THEN 0.0 ELSE CAST(least(num_comments, 50) AS DOUBLE) / 10.0 END AS weight
    FROM txt
),
points AS (
    SELECT m.id, m.position, g.latitude, g.longitude, w.weight
    FROM mentions m JOIN geocoded g USING (location) JOIN weights w USING (id)
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY mentions DESC, location) AS INTEGER) AS location_rank, location, mentions
    FROM counts
)
SELECT DISTINCT trim(location) AS location FROM mentions
