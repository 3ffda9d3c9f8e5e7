"""Place mentions from a gazetteer, geocoding, and the map and report tables built on them.

Mention finding is a dictionary match rather than a statistical recogniser:
text is split into tokens (maximal runs of Unicode letters or digits), and a
run of consecutive tokens that equals, case-sensitively, all tokens of a
gazetteer name is a candidate.  A candidate whose token span lies inside a
longer candidate is dropped; partly overlapping candidates both stay.  Any
``(id, position, location)`` table from another recogniser can replace it,
since everything downstream reads only those columns.

Execution: each token's look-ahead window comes from shifted copies of the
post's token and separator arrays, zipped before exploding (so exploded rows
stay small however long the text); tokens are inner-joined to the set of
first tokens of gazetteer names, n-grams are generated only from those
starts, and matched against the name set.  A window holds :data:`WINDOW`
tokens at most: a longer name is found by its first ones and then compared
whole, so one very long name doesn't widen every row.  Containment is a running maximum over the post's
candidates, a window partitioned by post id that the post partitioning
already satisfies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOKEN_CHAR = r"[\p{L}\p{N}]"
TOKEN = r"[\p{L}\p{N}]+"
SEPARATOR = r"[^\p{L}\p{N}]+"

#: Tokens looked ahead from each token of a text.
WINDOW = 4


def gazetteer_names(gazetteer: DataFrame) -> DataFrame:
    """Distinct tokenised names: ``(key, first, n_tokens, head)``; key is the tokens joined by spaces, head its first few."""
    toks = F.regexp_extract_all(F.col("name"), F.lit(TOKEN), 0)
    return (gazetteer.select(toks.alias("t"))
            .filter(F.size("t") > 0)
            .select(F.array_join("t", " ").alias("key"), F.col("t")[0].alias("first"),
                    F.size("t").alias("n_tokens"), F.array_join(F.slice("t", 1, WINDOW), " ").alias("head"))
            .distinct())


def place_mentions(posts: DataFrame, gazetteer: DataFrame, text: Column, id_col: str = "id",
                   keep: Sequence[str] = ()) -> DataFrame:
    """``(id, position, location)`` (plus ``keep`` columns) for every gazetteer mention.

    ``position`` is the index of the mention's first token; ``location`` is
    the exact text from its first to its last character.  ``posts`` must have
    a unique ``id_col``.
    """
    names = gazetteer_names(gazetteer)
    longest = names.agg(F.max("n_tokens")).first()[0] or 0
    if longest == 0:
        return posts.select(F.col(id_col), *keep, F.lit(None).cast("int").alias("position"),
                            F.lit(None).cast("string").alias("location")).filter(F.lit(False))
    width = min(longest, WINDOW)
    starts = names.groupBy("first").agg(F.max("n_tokens").alias("max_len"))
    keys = names.select("key")

    # Tokens and the separator runs between them, each from one regex scan of
    # the text; the look-ahead window of every token is a set of shifted
    # copies of both arrays zipped element-wise, linear in the text length.
    staged = posts.select(
        F.col(id_col), *keep,
        F.regexp_extract_all(text, F.lit(TOKEN), 0).alias("_toks"),
        F.regexp_extract_all(text, F.lit(SEPARATOR), 0).alias("_seps_all"),
        text.rlike(f"^{TOKEN_CHAR}").alias("_tok_first"))
    seps = F.when(F.col("_tok_first"), F.col("_seps_all")).otherwise(F.slice("_seps_all", 2, F.size("_seps_all")))
    staged = staged.select(id_col, *keep, "_toks", seps.alias("_seps"))
    shifted = [F.slice("_toks", k + 1, F.size("_toks")).alias(f"t{k}") for k in range(width)]
    shifted += [F.slice("_seps", k + 1, F.size("_seps")).alias(f"s{k}") for k in range(max(width - 1, 1))]
    zipped = staged.select(id_col, *keep, *shifted).select(
        id_col, *keep, F.arrays_zip(*[f"t{k}" for k in range(width)],
                                    *[f"s{k}" for k in range(max(width - 1, 1))]).alias("_w"))
    exploded = (zipped.select(id_col, *keep, F.posexplode_outer("_w").alias("position", "c"))
                .filter(F.col("c.t0").isNotNull())
                .select(id_col, *keep, "position", "c.*"))
    started = exploded.join(starts, exploded["t0"] == starts["first"], "inner")

    def gram(m: int) -> Column:
        key_parts, loc_parts = [], []
        for k in range(m):
            if k:
                key_parts.append(F.lit(" "))
                loc_parts.append(F.col(f"s{k - 1}"))
            key_parts.append(F.col(f"t{k}"))
            loc_parts.append(F.col(f"t{k}"))
        return F.struct(F.lit(m).alias("m"), F.concat(*key_parts).alias("key"),
                        F.concat(*loc_parts).alias("location"))

    cands = (started.select(id_col, *keep, "position", "max_len",
                            F.explode(F.array(*[gram(m) for m in range(1, width + 1)])).alias("g"))
             .filter((F.col("g.m") <= F.col("max_len")) & F.col("g.key").isNotNull())
             .select(id_col, *keep, "position", (F.col("position") + F.col("g.m") - 1).alias("end"),
                     "g.key", "g.location"))
    matched = cands.join(keys, "key", "inner")
    if longest > width:
        rest = names.filter(F.col("n_tokens") > width).select(F.col("key").alias("name"), F.col("head").alias("key"), "n_tokens")
        begun = cands.filter(F.col("end") - F.col("position") + 1 == width).join(rest, "key").join(
            staged.select(id_col, "_toks", "_seps"), id_col)
        part = lambda c, n: F.slice(c, F.col("position") + 1, n)
        pieces = F.zip_with(part("_toks", F.col("n_tokens")), part("_seps", F.col("n_tokens") - 1),
                            lambda t, s: F.concat(t, F.coalesce(s, F.lit(""))))
        whole = begun.filter(F.array_join(part("_toks", F.col("n_tokens")), " ") == F.col("name"))
        matched = matched.unionByName(whole.select(
            F.col("name").alias("key"), id_col, *keep, "position", (F.col("position") + F.col("n_tokens") - 1).alias("end"),
            F.array_join(pieces, "").alias("location")))
    earlier = (Window.partitionBy(id_col).orderBy(F.col("position").asc(), F.col("end").desc())
               .rowsBetween(Window.unboundedPreceding, -1))
    return (matched.withColumn("_cover", F.max("end").over(earlier))
            .filter(F.col("_cover").isNull() | (F.col("_cover") < F.col("end")))
            .select(id_col, *keep, F.col("position").cast("int").alias("position"), "location"))


def format_locations(mentions: DataFrame, posts: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, locations)``: each post's mentions in text order joined by ', '; '' when none."""
    joined = (mentions.groupBy(id_col)
              .agg(F.array_sort(F.collect_list(F.struct("position", "location"))).alias("ms"))
              .select(id_col, F.array_join(F.transform("ms", lambda m: m["location"]), ", ").alias("locations")))
    return (posts.select(id_col).join(joined, id_col, "left")
            .select(id_col, F.coalesce("locations", F.lit("")).alias("locations")))


def split_locations(formatted: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, piece, location)``: comma-joined strings back to one trimmed row per piece."""
    return (formatted.filter(F.trim("locations") != "")
            .select(id_col, F.posexplode(F.split("locations", ",")).alias("piece", "raw"))
            .select(id_col, F.col("piece").cast("int"), F.trim("raw").alias("location")))


def distinct_places(mentions: DataFrame) -> DataFrame:
    """Distinct trimmed mention texts, case-sensitive."""
    return mentions.select(F.trim("location").alias("location")).distinct()


def drop_generic_places(names: DataFrame, generic: Sequence[str]) -> DataFrame:
    """Names that may be geocoded: those whose lower case is not a generic place word."""
    if not generic:
        return names
    return names.filter(~F.lower("location").isin(*sorted(set(generic))))


def places_by_name(gazetteer: DataFrame) -> DataFrame:
    """The place each lower-cased name stands for: ``lkey``, ``place_id``, coordinates and address."""
    return (gazetteer.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
            .groupBy(F.lower("name").alias("lkey"))
            .agg(F.max(F.struct("importance", (-F.col("place_id")).alias("neg_id"), "place_id",
                                "latitude", "longitude", "full_address")).alias("b"))
            .select("lkey", "b.place_id", "b.latitude", "b.longitude", "b.full_address"))


def geocode_places(names: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``names`` (any table with a ``location``) with ``place_id``, ``latitude``, ``longitude``, ``full_address``.

    A name's place depends on the name alone, so mentions and counts are
    geocoded as they are, without a table of distinct names.  Candidates are gazetteer rows with coordinates whose lower-cased name
    equals the lower-cased mention; the highest importance wins, then the
    lowest place_id.  Names differing only in case resolve alike but stay
    separate rows; a row never yields two.
    """
    return (names.withColumn("lkey", F.lower("location"))
            .join(places_by_name(gazetteer), "lkey", "inner")
            .select(*names.columns, "place_id", "latitude", "longitude", "full_address"))


def mention_counts(mentions: DataFrame) -> DataFrame:
    """``(location, mentions)``: occurrences per case-sensitive name, repeats in a post included."""
    return mentions.groupBy("location").agg(F.count(F.lit(1)).alias("mentions"))


def engagement_weight(likes: Column | str = "score", comments: Column | str = "num_comments") -> Column:
    """1 + min(likes, 100) / 20 + min(comments, 50) / 10; a null input adds 0, not the cap.

    Not capped below: negative scores lower the weight.
    """
    lk = F.col(likes) if isinstance(likes, str) else likes
    cm = F.col(comments) if isinstance(comments, str) else comments
    lterm = F.when(lk.isNull(), F.lit(0.0)).otherwise(F.least(lk, F.lit(100)).cast("double") / 20.0)
    cterm = F.when(cm.isNull(), F.lit(0.0)).otherwise(F.least(cm, F.lit(50)).cast("double") / 10.0)
    return F.lit(1.0) + lterm + cterm


def heat_points(located_mentions: DataFrame, id_col: str = "id") -> DataFrame:
    """``(id, position, latitude, longitude, weight)``: one point per geocoded mention.

    ``located_mentions`` are geocoded mentions with their post's ``weight``.
    Repeats in a post each give a point at the post's full weight.
    """
    return located_mentions.select(id_col, "position", "latitude", "longitude", "weight")


def location_report(located_counts: DataFrame, min_mentions: int = 1) -> DataFrame:
    """Geocoded names with mentions and place, most mentioned first, then by name.

    ``min_mentions`` above 1 suppresses rarely mentioned places, which in
    published aggregates could point at individual posters.
    """
    return (located_counts.filter(F.col("mentions") >= min_mentions)
            .select("location", "mentions", "latitude", "longitude", "full_address")
            .orderBy(F.col("mentions").desc(), F.col("location").asc()))


def top_locations(counts: DataFrame, n: int = 5) -> DataFrame:
    """``(location_rank, location, mentions)`` for the ``n`` most mentioned names (ties by name).

    A global top-n (``TakeOrderedAndProject``); the rank window then runs over
    at most ``n`` rows.
    """
    top = counts.orderBy(F.col("mentions").desc(), F.col("location").asc()).limit(n)
    w = Window.orderBy(F.col("mentions").desc(), F.col("location").asc())
    return top.select(F.row_number().over(w).alias("location_rank"), "location", "mentions")


def map_markers(counts: DataFrame, gazetteer: DataFrame, generic: Sequence[str], n: int = 10) -> DataFrame:
    """The top ``n`` names, then only those geocoded; dropped names are not replaced."""
    return (geocode_places(drop_generic_places(top_locations(counts, n), generic), gazetteer)
            .select("location_rank", "location", "mentions", "latitude", "longitude")
            .orderBy("location_rank"))


def map_center(points: DataFrame) -> DataFrame:
    """Unweighted mean latitude and longitude of the points; no row when there are none."""
    return (points.agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                       F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 0).select("latitude", "longitude"))


def heat_grid(points: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """``(cell_lat, cell_lon, points, total_weight)`` per map cell holding a point."""
    return (points.groupBy(F.floor(F.col("latitude") / cell_degrees).cast("int").alias("cell_lat"),
                           F.floor(F.col("longitude") / cell_degrees).cast("int").alias("cell_lon"))
            .agg(F.count(F.lit(1)).alias("points"), F.sum("weight").alias("total_weight")))
