"""Place mentions found by a corpus-level statistical recogniser (no gazetteer).

Candidates are maximal runs of capitalised tokens joined by
white space only (punctuation ends a run).  For every
distinct run the corpus gives two counts: how often it occurs, and how often
it directly follows a place cue ("in", "from", "to", "near", ...).  A run is
classified as a place when its
smoothed cue rate ``(cued + a) / (total + a + b)`` reaches ``threshold``;
every occurrence of a classified run is then a mention.  Names that people
write after "moved to" or "live in" are learned from the text itself, so
places missing from any gazetteer are found too, while capitalised words
that rarely follow a cue (names, sentence starts) are not.

Execution: per-post arrays become one row per run, linear in the text length; the per-run counts aggregate partially on
the map side; the classified runs join back to the candidates, a join adaptive
execution broadcasts when small and splits when skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import WS
from postpulse.operators.places import SEPARATOR, TOKEN, TOKEN_CHAR

#: Words that commonly introduce a place name in English.
PLACE_CUES = ("in", "from", "to", "near", "across", "around", "outside", "visit", "visited", "visiting",
              "toward", "towards", "into", "via", "through")

#: Capitalised tokens joined by white space only, as long as they go on.
RUN = (rf"(?<!{TOKEN_CHAR})\p{{Lu}}{TOKEN_CHAR}*+"
       rf"(?:{WS}++\p{{Lu}}{TOKEN_CHAR}*+)*+")


def capitalised_runs(posts: DataFrame, text: Column, id_col: str = "id",
                     cues: Sequence[str] = PLACE_CUES) -> DataFrame:
    """``(id, position, location, cued)``: every maximal run of capitalised tokens.

    ``location`` is the exact text of the run; ``cued`` tells whether the
    token before it is a place cue.
    """
    staged = posts.select(
        F.col(id_col),
        F.regexp_extract_all(text, F.lit(RUN), 0).alias("run"),
        F.regexp_extract_all(text, F.lit(TOKEN), 0).alias("_toks"),
        F.regexp_extract_all(text, F.lit(SEPARATOR), 0).alias("_seps"),
        text.rlike(f"^{TOKEN_CHAR}").alias("_tok_first"))
    n = F.size("_toks")
    # The separator before each token; a text that starts with a token has none there.
    before = F.when(F.col("_tok_first"), F.concat(F.array(F.lit("")), "_seps")).otherwise(F.col("_seps"))
    staged = staged.select(
        id_col, "run",
        F.transform("_toks", lambda t, i: F.struct(i.alias("position"), t.rlike(r"^\p{Lu}").alias("capital"))).alias("token"),
        F.slice(F.concat(F.array(F.lit("")), "_toks"), 1, n).alias("previous"),
        F.slice(F.transform(before, lambda x: x.rlike(f"^{WS}+$")), 1, n).alias("joined"))
    # Both lists name the runs in text order: their first tokens, and their texts.
    starts = F.filter(F.arrays_zip("token", "previous", "joined"), lambda w: w["token"]["capital"] & ~(
        w["joined"] & w["previous"].rlike(r"^\p{Lu}")))
    runs = (staged.select(id_col, "run", starts.alias("start"))
            .select(id_col, F.explode(F.arrays_zip("run", "start")).alias("r")))
    return runs.select(id_col, F.col("r.start.token.position").alias("position"), F.col("r.run").alias("location"),
                       F.lower("r.start.previous").isin(*cues).alias("cued"))


def place_runs(runs: DataFrame, threshold: float = 0.5,
               prior_cued: float = 1.0, prior_other: float = 4.0) -> DataFrame:
    """``(location, occurrences, cued, score)`` for the runs classified as places."""
    stats = runs.groupBy("location").agg(F.count(F.lit(1)).alias("occurrences"),
                                         F.count_if("cued").alias("cued"))
    score = (F.col("cued") + F.lit(prior_cued)) / (F.col("occurrences") + F.lit(prior_cued + prior_other))
    return (stats.withColumn("score", score)
            .filter(F.col("score") >= threshold))


def recognised_places(posts: DataFrame, text: Column, id_col: str = "id",
                      threshold: float = 0.5) -> DataFrame:
    """``(id, position, location, score)``: every occurrence of a run classified as a place."""
    runs = capitalised_runs(posts, text, id_col)
    places = place_runs(runs, threshold).select("location", "score")
    return runs.join(places, "location", "inner").select(id_col, "position", "location", "score")
