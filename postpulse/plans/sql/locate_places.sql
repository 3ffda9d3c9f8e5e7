-- Location report over the extracted posts.
WITH latest AS (
    SELECT * FROM submissions
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY fetched_at DESC, num_comments DESC NULLS LAST, score DESC NULLS LAST,
                 created_utc DESC NULLS LAST, title DESC NULLS LAST, selftext DESC NULLS LAST,
                 subreddit DESC NULLS LAST, author DESC NULLS LAST, permalink DESC NULLS LAST,
                 url DESC NULLS LAST, listing DESC NULLS LAST, time_filter DESC NULLS LAST) = 1
),
req AS (SELECT lower(trim(community)) AS key FROM watchlists WHERE watchlist = 'default' GROUP BY key),
listed AS (
    SELECT l.*, row_number() OVER (PARTITION BY lower(trim(l.subreddit)) ORDER BY l.score DESC NULLS LAST, l.id) AS r
    FROM latest l JOIN req ON lower(trim(l.subreddit)) = req.key
    WHERE l.created_utc > 1735689600 - 604800 AND l.created_utc <= 1735689600
    QUALIFY r <= 100
),
rel AS (
    SELECT l.* FROM listed l
    WHERE EXISTS (SELECT 1 FROM term_lists k WHERE k.list = 'keyword' AND contains(lower(coalesce(l.title, '') || ' ' || coalesce(l.selftext, '')), k.term))
),
stops AS (SELECT list(DISTINCT term) AS s FROM term_lists WHERE list = 'stop'),
extracted AS (
    SELECT l.id AS post_id, make_timestamptz(CAST(l.created_utc * 1000000 AS BIGINT)) AS timestamp,
           coalesce(l.title, '') AS title, coalesce(l.selftext, '') AS content, l.score AS likes,
           l.num_comments AS comments, l.subreddit, coalesce(l.author, '[deleted]') AS author, l.permalink, l.url,
           array_to_string(list_filter(string_split(
       trim(regexp_replace(
           regexp_replace(
               regexp_replace(
                   regexp_replace(
                       regexp_replace(coalesce(l.title, '') || ' ' || coalesce(l.selftext, ''), '(?:http|www)[^\t-\r\x1c-\x20\x{85}\p{Z}]+', '', 'g'),
                       '[^\x00-\x7F]', '', 'g'),
                   '[^A-Za-z0-9_\t-\r\x1c-\x20]', '', 'g'),
               '[0-9]', '', 'g'),
           '[\t-\r\x1c-\x20\x{85}\p{Z}]+', ' ', 'g'), ' '), ' '),
               lambda x: x <> '' AND NOT list_contains(stops.s, lower(x))), ' ') AS cleaned_content
    FROM rel l, stops
),
txt AS (
    SELECT post_id AS id, lower(trim(subreddit)) AS community, likes AS score, comments AS num_comments,
           title || ' ' || content AS t
    FROM extracted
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
    SELECT g.location, z.latitude, z.longitude, z.full_address
    FROM geocodable g JOIN best b ON lower(g.location) = b.lkey JOIN gazetteer z ON z.place_id = b.place_id
),
counts AS (SELECT location, count(*) AS mentions FROM mentions GROUP BY location)
SELECT c.location, c.mentions, g.latitude, g.longitude, g.full_address
FROM counts c JOIN geocoded g USING (location) ORDER BY c.mentions DESC, c.location
