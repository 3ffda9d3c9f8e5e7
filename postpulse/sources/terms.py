"""Term lists (keywords, risk phrases, stop words, generic places).

Term lists are configuration written by people: their size does not depend on
the posts.  Matching compiles them into literal Spark expressions, so a list
is read once on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of the lists in ``term_lists``.
KEYWORD = "keyword"
HIGH_RISK = "high_risk"
MODERATE = "moderate"
GENERIC_PLACE = "generic_place"
STOP = "stop"


def term_table(term_lists: DataFrame, list_name: str) -> DataFrame:
    """``(term, position)`` for one list; a term listed twice keeps its first position."""
    return (term_lists.filter(F.col("list") == list_name)
            .groupBy("term").agg(F.min("position").alias("position")))


def ordered_terms(term_lists: DataFrame, list_name: str) -> list[str]:
    """The list's distinct terms in position order, as Python strings."""
    cached = getattr(term_lists, "_postpulse_terms", None)
    if cached is not None:
        return cached.get(list_name, [])
    return [r["term"] for r in term_table(term_lists, list_name).orderBy("position", "term").collect()]


#: Lists the jobs read.
KNOWN_LISTS = (KEYWORD, HIGH_RISK, MODERATE, GENERIC_PLACE, STOP)


def all_term_lists(term_lists: DataFrame, names: tuple[str, ...] = KNOWN_LISTS) -> dict[str, list[str]]:
    """The named lists' distinct terms in position order, read in one scan."""
    rows = (term_lists.filter(F.col("list").isin(*names)).groupBy("list", "term")
            .agg(F.min("position").alias("position")).orderBy("list", "position", "term").collect())
    result: dict[str, list[str]] = {}
    for r in rows:
        result.setdefault(r["list"], []).append(r["term"])
    return result
