"""Distribution summaries: label counts, tier shares, crosstabs and daily trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.operators.risk import TIERS


def label_counts(df: DataFrame, label: str) -> DataFrame:
    """``(label, count)``: rows per label, count descending then label."""
    return (df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col(label).asc()))


def shares(counts: DataFrame, label: str, decimals: int = 1) -> DataFrame:
    """Percentage of each label to ``decimals`` places (a pie chart's data).

    ``counts`` has one row per label, so the total is a window over a handful
    of rows.
    """
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("percentage", F.round(F.col("count").cast("double") / total * 100.0, decimals))
            .orderBy(F.col("count").desc(), F.col(label).asc()))


def tier_crosstab(df: DataFrame, row: Column | str, name: str, tier_col: str = "risk_level",
                  tiers: Sequence[str] = TIERS) -> DataFrame:
    """Rows by ``row``, one zero-filled count column per tier (all tiers always present)."""
    r = F.col(row) if isinstance(row, str) else row
    t = F.col(tier_col)
    return (df.groupBy(r.alias(name))
            .agg(*[F.count_if(t == F.lit(x)).alias(x) for x in tiers])
            .orderBy(name))
