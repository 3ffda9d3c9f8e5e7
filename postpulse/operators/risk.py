"""Rule-based concern tiers from risk-term lists and sentiment.

The tiers are keyword heuristics intended for aggregate analysis; they are
not clinical assessments.  Matching is literal substring search, so curly
apostrophes or hyphen variants of a listed phrase are not found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import fold_punctuation, fold_term, full_text, matched_terms

HIGH_RISK = "High-Risk"
MODERATE = "Moderate Concern"
LOW = "Low Concern"

#: The three tiers in the column order of crosstabs (alphabetical).
TIERS = [HIGH_RISK, LOW, MODERATE]


def count_risk_terms(posts: DataFrame, high_risk: Sequence[str], moderate: Sequence[str],
                     text: Column | None = None, normalize: bool = False) -> DataFrame:
    """Add ``high_risk_terms``, ``high_risk_matches`` and ``moderate_concern_matches``.

    A term counts once per post however often it occurs; overlapping terms
    each count.  With ``normalize`` apostrophe and hyphen variants are folded
    in text and terms, which recovers phrases the literal match misses (a
    curly apostrophe, 'self-harm' for 'self harm').
    """
    lowered = F.lower(text if text is not None else full_text())
    if normalize:
        lowered = fold_punctuation(lowered)
        high_risk = list(dict.fromkeys(fold_term(t) for t in high_risk))
        moderate = list(dict.fromkeys(fold_term(t) for t in moderate))
    return (posts.withColumn("_lowered", lowered)
            .withColumn("high_risk_terms", matched_terms("_lowered", high_risk))
            .withColumn("high_risk_matches", F.size("high_risk_terms").cast("int"))
            .withColumn("moderate_concern_matches", F.size(matched_terms("_lowered", moderate)).cast("int"))
            .drop("_lowered"))


def risk_level(high: Column | str = "high_risk_matches", moderate: Column | str = "moderate_concern_matches",
               sentiment: Column | str = "sentiment") -> Column:
    """High-Risk on any high-risk term; else Moderate Concern on a moderate term or
    Negative sentiment; else Low Concern."""
    h = F.col(high) if isinstance(high, str) else high
    m = F.col(moderate) if isinstance(moderate, str) else moderate
    s = F.col(sentiment) if isinstance(sentiment, str) else sentiment
    return (F.when(h > 0, F.lit(HIGH_RISK))
            .when((m > 0) | (F.coalesce(s, F.lit("")) == F.lit("Negative")), F.lit(MODERATE))
            .otherwise(F.lit(LOW)))
