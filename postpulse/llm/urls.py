"""Allow or block page addresses: listed rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and
path.  It learns from a small table of labelled addresses; without one, from
addresses that the rules decide, so it extends a hand-kept list to hosts that
resemble the listed ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Addresses the model learns from at most.
MAX_LABELLED = 20_000

#: Buckets that n-grams are hashed to.
FEATURES = 1 << 16


class Rule(NamedTuple):
    """A verdict (``block`` or ``allow``) for a host with its subdomains and all paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for a null or an address without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matched_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r)):
        on_host = (host == rule.host) | host.endswith("." + rule.host)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        fits.append(F.when(on_host & path.startswith(rule.path), value))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with its part."""

    def grams(mark: str, text: Column, n: int) -> Column:
        places = F.when(F.length(text) >= n, F.sequence(F.lit(1), F.length(text) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n))))

    parts = {"h": F.concat(F.lit("^"), host, F.lit("$")), "p": F.concat(F.lit("^"), path, F.lit("$"))}
    return F.concat(*(grams(mark, text, n) for mark, text in parts.items() for n in (3, 4, 5)))


def _features(urls: DataFrame) -> DataFrame:
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashed.transform(urls.withColumn("grams", _grams(F.col("host"), F.col("path")))).drop("grams")


def fit_url_model(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> LogisticRegressionModel | None:
    """Learn to block from ``host``, ``path`` and ``label`` (1: block).

    At most ``max_labelled`` distinct addresses are used, chosen by a hash.  None
    if they don't hold both labels.
    """
    bounded = (labelled.select("host", "path", F.col("label").cast("double").alias("label")).where("label is not null")
               .distinct().orderBy(F.xxhash64("host", "path"), "label").limit(max_labelled))
    if bounded.select("label").distinct().count() < 2:
        return None
    return LogisticRegression(maxIter=30, regParam=1e-3).fit(_features(bounded))


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Judge the ``url`` of each row of ``pages`` (``page_id``, ``url``; other columns are ignored).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the longest
    fitting rule, or null), ``verdict`` (``allow`` or ``block``: the rule's, else the
    model's) and ``block_score``, the model's probability.  ``labelled`` has ``url``
    and ``label`` (1: block).  If there is nothing to learn from, addresses without
    a rule are allowed with score 0.  A null address has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("found", matched_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        examples = ruled.where("found is not null").withColumn("label", F.col("found.verdict") == "block")
    else:
        examples = labelled.select(host.alias("host"), path.alias("path"), "label")
    model = fit_url_model(examples)
    if model is None:
        scored = ruled.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(_features(ruled)).withColumn("block_score", vector_to_array("probability")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learned).alias("verdict"), "block_score")
