"""Lexicon sentiment in the style of VADER (Hutto and Gilbert, ICWSM 2014).

The scorer reads a valence lexicon ``(token, valence)`` and a modifier table
``(token, kind)`` with kinds ``booster``, ``dampener`` and ``negator``, and
returns ``neg``, ``neu``, ``pos`` and ``compound`` for each post's raw text.

Rules, applied per token:

1. Text is split on white space; ASCII punctuation is stripped from the edges
   of a token unless that would leave two characters or fewer (so emoticons
   and short contractions stay whole); one-character tokens are dropped.
   Look-ups are in lower case.
2. A lexicon token starts at its valence; boosters, dampeners and ``kind``
   followed by ``of`` score 0; other tokens are neutral.
3. An ALL-CAPS lexicon token gains 0.733 in magnitude when only some of the
   text's tokens are in capitals.
4. Each of the three preceding tokens that is not itself in the lexicon may
   modify the valence, nearest first: a booster adds 0.293 in the valence's
   direction (a dampener subtracts it; capitals add 0.733), scaled by 1,
   0.95 and 0.9 with distance; then a negator, or a token containing "n't",
   multiplies by -0.74.  "never so" / "never this" intensify instead (x1.5
   at distance two, x1.25 at three), and a preceding "least" negates unless
   it follows "at" or "very".
5. Valences before the first "but" are halved; those after it gain 50%.
6. '!' (up to four, 0.292 each) and two or more '?' (0.18 each, 0.96 for four
   or more) push a non-zero sum away from zero.
7. With a table of idioms, a phrase that it lists counts once, with its own
   valence, instead of the words inside it; rules 3 to 5 then apply to its first word.
8. ``compound = s / sqrt(s^2 + 15)`` rounded to 4 places; ``pos``, ``neg``,
   ``neu`` are the shares of positive mass, negative mass and neutral tokens,
   rounded to 3 places.  Text without tokens scores four zeros.

Execution: the neighbour context of every token comes from shifted copies of
the post's token array zipped element-wise (so each exploded row stays small,
whatever the text length); the tokens are exploded and inner-joined to the
broadcast dictionary so that only lexicon hits travel on, and the per-post
sums are aggregated by post id.  When the posts arrive hash-partitioned by id
this adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import NON_WS, WS

# Constants of the method (VADER's published values).
BOOST = 0.293           # booster / dampener increment
CAPS_BOOST = 0.733      # ALL-CAPS increment
NEGATION = -0.74        # negation scalar
DISTANCE_SCALE = {1: 1.0, 2: 0.95, 3: 0.9}
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MAX_BOOST = 0.96
ALPHA = 15.0            # compound normalisation constant

PUNCT = r"[!-/:-@\[-`{-~]"

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"


def sentiment_dictionary(lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """``(key, valence, kind)`` keyed by lower-cased token: one row per lexicon or modifier token."""
    lex = lexicon.groupBy(F.lower("token").alias("key")).agg(F.max("valence").alias("valence"))
    mods = modifiers.groupBy(F.lower("token").alias("key")).agg(F.max("kind").alias("kind"))
    return lex.join(mods, "key", "full_outer")


def _is_upper(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def tokens(text: Column) -> Column:
    """The scorer's tokens: white-space split, edge punctuation stripped, length > 1."""
    pieces = F.regexp_extract_all(text, F.lit(f"{NON_WS}+"), 0)
    cores = F.transform(pieces, lambda t: F.struct(
        t.alias("t"), F.regexp_replace(t, f"^{PUNCT}+|{PUNCT}+$", "").alias("core")))
    stripped = F.transform(cores, lambda c: F.when(F.length(c["core"]) <= 2, c["t"]).otherwise(c["core"]))
    return F.filter(stripped, lambda t: F.length(t) > 1)


def _shift_right(arr: Column, k: int, n: Column) -> Column:
    """Element ``i`` of the result is ``arr[i - k]`` (null for ``i < k``); same length ``n``."""
    return F.slice(F.concat(F.array_repeat(F.lit(None).cast("string"), k), arr), 1, n)


def _shift_right_flag(arr: Column, k: int, n: Column) -> Column:
    return F.slice(F.concat(F.array_repeat(F.lit(False), k), arr), 1, n)


def idiom_words(token_rows: DataFrame, texts: DataFrame, idioms: DataFrame) -> DataFrame:
    """``(_id, i, idiom)``: the words of every idiom found; its valence stands at the first, 0 at the others.

    ``token_rows`` has each token (``tl``) with its place ``i`` and the next one
    (``n1``), ``texts`` each post's tokens (``_low``), ``idioms`` ``phrase`` and ``valence``.
    A phrase is found by its first two words and then compared whole, so its
    length widens no row.  Phrases of one word belong in the lexicon and are
    ignored; where two overlap, the longer one gives the word's value.
    """
    words = F.split(F.lower(F.trim("phrase")), f"{WS}+")
    listed = (idioms.select(words.alias("words"), "valence").filter(F.size("words") > 1)
              .groupBy("words").agg(F.max("valence").alias("valence"))
              .select("words", "valence", F.col("words")[0].alias("tl"), F.col("words")[1].alias("n1")))
    n = F.size("words")
    found = (token_rows.select("_id", "i", "tl", "n1").join(listed, ["tl", "n1"]).join(texts.select("_id", "_low"), "_id")
             .filter(F.slice("_low", F.col("i") + 1, n) == F.col("words")))
    values = found.select("_id", n.alias("n"), F.posexplode(F.sequence("i", F.col("i") + n - 1)).alias("k", "i"), "valence")
    best = F.max(F.struct("n", F.when(F.col("k") == 0, F.col("valence")).otherwise(0.0).alias("v")))
    return values.groupBy("_id", "i").agg(best.alias("b")).select("_id", "i", F.col("b.v").alias("idiom"))


def score_sentiment(posts: DataFrame, lexicon: DataFrame, modifiers: DataFrame, text: Column,
                    id_col: str = "id", idioms: DataFrame | None = None) -> DataFrame:
    """Add ``sentiment_scores`` (struct neg, neu, pos, compound) and ``compound_score``.

    ``posts`` must have a unique ``id_col``.  ``idioms`` is an optional table of
    phrases with a ``valence`` of their own (rule 7).
    """
    dictionary = sentiment_dictionary(lexicon, modifiers)
    # Each array is computed once per post; the neighbour arrays are shifted
    # copies zipped element-wise, so no lambda reads a whole outer array and
    # the work stays linear in the number of tokens.  The post's own columns
    # ride along the per-post branch, so the scores attach without a join back
    # to a differently pruned copy of the posts.
    cols = posts.columns
    staged = posts.withColumn("_text", text).withColumn("_toks", tokens(F.col("_text")))
    staged = (staged.withColumn("_low", F.transform("_toks", lambda t: F.lower(t)))
              .withColumn("_up", F.transform("_toks", _is_upper)))
    n = F.size("_toks")
    caps = F.size(F.filter("_up", lambda u: u))
    q = _count_char(F.col("_text"), "?")
    emphasis = (F.least(_count_char(F.col("_text"), "!"), F.lit(EXCLAMATION_MAX)) * F.lit(EXCLAMATION_STEP)
                + F.when(q > 3, F.lit(QUESTION_MAX_BOOST)).when(q > 1, q * F.lit(QUESTION_STEP))
                .otherwise(F.lit(0.0)))
    low, up = F.col("_low"), F.col("_up")
    ctx = staged.select(
        *cols,
        F.col(id_col).alias("_id"),
        n.alias("n_tokens"),
        ((caps > 0) & (caps < n)).alias("cap_diff"),
        (F.array_position(low, F.lit("but")) - 1).alias("but_i"),
        emphasis.alias("emphasis"),
        low.alias("tl"), up.alias("up"),
        _shift_right(low, 1, n).alias("p1"), _shift_right(low, 2, n).alias("p2"),
        _shift_right(low, 3, n).alias("p3"),
        _shift_right_flag(up, 1, n).alias("u1"), _shift_right_flag(up, 2, n).alias("u2"),
        _shift_right_flag(up, 3, n).alias("u3"),
        F.slice(low, 2, n).alias("n1"),
        F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")).alias("i"),
    ).select(*cols, "_id", "n_tokens", "cap_diff", "but_i", "emphasis",
             F.arrays_zip("tl", "up", "p1", "p2", "p3", "u1", "u2", "u3", "n1", "i").alias("ctx"))

    per_post = ctx.select(*cols, "_id", "n_tokens", "emphasis")
    tok_rows = (ctx.select("_id", "cap_diff", "but_i", F.explode_outer("ctx").alias("c"))
                .filter(F.col("c").isNotNull())
                .select("_id", "cap_diff", "but_i", "c.*"))

    d0 = dictionary.filter(F.col("valence").isNotNull()).select(
        F.col("key").alias("tl"), F.col("valence").alias("v0"), F.col("kind").alias("k0"))
    if idioms is None:
        hits = tok_rows.join(d0, "tl", "inner")
    else:
        texts = staged.select(F.col(id_col).alias("_id"), "_low")
        marked = tok_rows.join(idiom_words(tok_rows, texts, idioms), ["_id", "i"], "left")
        phrases = marked.filter("idiom <> 0").withColumn("v0", F.col("idiom")).withColumn("k0", F.lit(None).cast("string"))
        hits = marked.filter("idiom is null").join(d0, "tl", "inner").unionByName(phrases).drop("idiom")
    for k in (1, 2, 3):
        dk = dictionary.select(F.col("key").alias(f"p{k}"), F.col("valence").alias(f"v{k}"),
                               F.col("kind").alias(f"k{k}"))
        hits = hits.join(dk, f"p{k}", "left")

    v = F.when(F.col("k0").isin("booster", "dampener"), F.lit(0.0)).otherwise(F.col("v0"))
    v = F.when((F.col("tl") == "kind") & (F.coalesce(F.col("n1"), F.lit("")) == "of"), F.lit(0.0)).otherwise(v)
    hits = hits.withColumn("v", v)
    hits = hits.withColumn("v", F.when(F.col("up") & F.col("cap_diff") & (F.col("v") != 0),
                                       F.col("v") + F.signum("v") * F.lit(CAPS_BOOST)).otherwise(F.col("v")))

    def negated(k: int) -> Column:
        p = F.col(f"p{k}")
        return (F.coalesce(F.col(f"k{k}"), F.lit("")) == "negator") | p.contains("n't")

    so_this = ("so", "this")
    for k in (1, 2, 3):
        p, vk, kind, up = F.col(f"p{k}"), F.col(f"v{k}"), F.col(f"k{k}"), F.col(f"u{k}")
        applies = p.isNotNull() & vk.isNull()
        cur = F.col("v")
        base = F.when(kind == "booster", F.lit(BOOST)).when(kind == "dampener", F.lit(-BOOST)).otherwise(F.lit(0.0))
        signed = F.when(cur < 0, -base).otherwise(base)
        with_caps = F.when((signed != 0) & up & F.col("cap_diff"),
                           signed + F.when(cur > 0, F.lit(CAPS_BOOST)).otherwise(F.lit(-CAPS_BOOST))).otherwise(signed)
        hits = hits.withColumn("v", F.when(applies, cur + with_caps * F.lit(DISTANCE_SCALE[k])).otherwise(cur))
        cur = F.col("v")
        if k == 1:
            factor = F.when(negated(1), F.lit(NEGATION)).otherwise(F.lit(1.0))
        elif k == 2:
            factor = (F.when((F.col("p2") == "never") & F.col("p1").isin(*so_this), F.lit(1.5))
                      .when(negated(2), F.lit(NEGATION)).otherwise(F.lit(1.0)))
        else:
            factor = (F.when((F.col("p3") == "never")
                             & (F.col("p2").isin(*so_this) | F.col("p1").isin(*so_this)), F.lit(1.25))
                      .when(negated(3), F.lit(NEGATION)).otherwise(F.lit(1.0)))
        hits = hits.withColumn("v", F.when(applies, cur * factor).otherwise(cur))

    least = ((F.col("p1") == "least") & F.col("v1").isNull()
             & ~F.coalesce(F.col("p2").isin("at", "very"), F.lit(False)))
    hits = hits.withColumn("v", F.when(least, F.col("v") * F.lit(NEGATION)).otherwise(F.col("v")))
    hits = hits.withColumn("v", F.when(F.col("but_i") < 0, F.col("v"))
                           .when(F.col("i") < F.col("but_i"), F.col("v") * F.lit(0.5))
                           .when(F.col("i") > F.col("but_i"), F.col("v") * F.lit(1.5))
                           .otherwise(F.col("v")))

    sums = hits.groupBy("_id").agg(
        F.sum("v").alias("s"),
        F.sum(F.when(F.col("v") > 0, F.col("v") + 1.0).otherwise(0.0)).alias("pos_sum"),
        F.sum(F.when(F.col("v") < 0, F.col("v") - 1.0).otherwise(0.0)).alias("neg_sum"),
        F.count_if(F.col("v") != 0).alias("nonzero"),
    )
    scored = per_post.join(sums, "_id", "left").select(
        *cols, "n_tokens", "emphasis",
        F.coalesce("s", F.lit(0.0)).alias("s"),
        F.coalesce("pos_sum", F.lit(0.0)).alias("pos_sum"),
        F.coalesce("neg_sum", F.lit(0.0)).alias("neg_sum"),
        F.coalesce("nonzero", F.lit(0)).alias("nonzero"))

    s = F.col("s")
    e = F.col("emphasis")
    s_emph = F.when(s > 0, s + e).when(s < 0, s - e).otherwise(s)
    compound = F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s_emph / F.sqrt(s_emph * s_emph + F.lit(ALPHA)))), 4)
    ps, ns = F.col("pos_sum"), F.col("neg_sum")
    ps2 = F.when(ps > F.abs(ns), ps + e).otherwise(ps)
    ns2 = F.when(ps < F.abs(ns), ns - e).otherwise(ns)
    neu_count = (F.col("n_tokens") - F.col("nonzero")).cast("double")
    total = ps2 + F.abs(ns2) + neu_count
    has = F.col("n_tokens") > 0

    def share(x):
        return F.when(has & (total > 0), F.round(F.abs(x / total), 3)).otherwise(F.lit(0.0))

    scores = F.struct(share(ns2).alias("neg"), share(neu_count).alias("neu"), share(ps2).alias("pos"),
                      F.when(has, compound).otherwise(F.lit(0.0)).alias("compound"))
    return (scored.withColumn("sentiment_scores", scores)
            .withColumn("compound_score", F.col("sentiment_scores.compound"))
            .drop("n_tokens", "emphasis", "s", "pos_sum", "neg_sum", "nonzero"))


def label_sentiment(compound: Column | str = "compound_score") -> Column:
    """Positive at compound >= 0.05, Negative at <= -0.05, otherwise Neutral."""
    c = F.col(compound) if isinstance(compound, str) else compound
    return (F.when(c >= 0.05, F.lit(POSITIVE)).when(c <= -0.05, F.lit(NEGATIVE)).otherwise(F.lit(NEUTRAL)))
