"""Research views: trends over time, approximate aggregates, annotator agreement and a learned tier model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.text import community_key, full_text
from postpulse.operators.posts import latest_posts
from postpulse.operators.relevance import flag_relevant
from postpulse.operators.risk import TIERS, count_risk_terms
from postpulse.operators.tfidf import TERM_PATTERN
from postpulse.sources.terms import HIGH_RISK, KEYWORD, STOP, ordered_terms
from postpulse.sources.tables import Tables


def utc_day(epoch_seconds: Column | str = "created_utc") -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def iso_week_start(day: Column) -> Column:
    """The Monday starting the ISO week of ``day``."""
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def run_daily_high_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, relevant posts and high-risk posts per community and UTC day."""
    t = Tables(spark, data_dir)
    posts = latest_posts(t.submissions).filter(F.col("created_utc").isNotNull())
    flagged = count_risk_terms(flag_relevant(posts, ordered_terms(t.term_lists, KEYWORD)),
                               ordered_terms(t.term_lists, HIGH_RISK), [])
    return (flagged.groupBy(community_key("subreddit").alias("community"), utc_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("posts"), F.count_if("relevant").alias("relevant_posts"),
                 F.count_if(F.col("high_risk_matches") > 0).alias("high_risk_posts")))


def run_weekly_keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts containing each keyword per ISO week (Monday, UTC) across all communities."""
    t = Tables(spark, data_dir)
    posts = latest_posts(t.submissions).filter(F.col("created_utc").isNotNull())
    flagged = flag_relevant(posts, ordered_terms(t.term_lists, KEYWORD))
    return (flagged.select(iso_week_start(utc_day()).alias("week"), F.explode("matched_keywords").alias("keyword"))
            .groupBy("week", "keyword").agg(F.count(F.lit(1)).alias("posts")))


def run_approx_distinct_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null authors per community over all fetched rows.

    The sketch merges partially on the map side, so a community holding a
    large share of rows costs one small sketch per task, not a shuffle of its
    authors.
    """
    subs = Tables(spark, data_dir).submissions
    return (subs.groupBy(community_key("subreddit").alias("community"))
            .agg(F.approx_count_distinct("author", rsd).cast("double").alias("authors")))


def run_approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile score per community (rank error 1/accuracy)."""
    posts = latest_posts(Tables(spark, data_dir).submissions, text=False).filter(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (posts.groupBy(community_key("subreddit").alias("community")).agg(q.alias("q"))
            .select("community", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def run_approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100, tracked: int = 20_000) -> DataFrame:
    """About the ``k`` most frequent corpus terms with estimated counts, in one pass.

    Each task keeps a sketch of ``tracked`` terms and the sketches merge, so
    memory and shuffle don't grow with the number of distinct terms.
    """
    t = Tables(spark, data_dir)
    stops = sorted(set(ordered_terms(t.term_lists, STOP)))
    tokens = F.regexp_extract_all(F.lower(full_text()), F.lit(TERM_PATTERN), 0)
    terms = latest_posts(t.submissions).select(F.explode(tokens).alias("term"))
    if stops:
        terms = terms.filter(~F.col("term").isin(*stops))
    top = terms.agg(F.call_function("approx_top_k", F.col("term"), F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).toDF("term", "est_count")


def majority_labels(annotations: DataFrame) -> DataFrame:
    """``(post_id, majority_label)`` from annotators' latest risk labels.

    Per post and annotator, the label with the latest ``annotated_at`` counts
    (null labels ignored; an annotator whose latest rows disagree is ignored).
    A post's majority label is held by more annotators than any other; ties
    and unlabelled posts are left out.  Groups are per post, bounded by the
    number of annotators.
    """
    labelled = annotations.filter(F.col("risk_label").isNotNull())
    latest_at = F.max("annotated_at").over(Window.partitionBy("post_id", "annotator_id"))
    per_annotator = (labelled.withColumn("_latest", latest_at).filter(F.col("annotated_at") == F.col("_latest"))
                     .groupBy("post_id", "annotator_id")
                     .agg(F.count_distinct("risk_label").alias("n"), F.min("risk_label").alias("label"))
                     .filter(F.col("n") == 1))
    votes = per_annotator.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("votes"))
    ranked = votes.groupBy("post_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("nv"), F.col("label")))).alias("v"))
    return (ranked.filter((F.size("v") == 1) | (F.col("v")[0]["nv"] != F.col("v")[1]["nv"]))
            .select("post_id", F.col("v")[0]["label"].alias("majority_label")))


def annotated_posts(t: Tables) -> DataFrame:
    """Current rows of the posts that annotators saw; fetches of other posts are dropped before the grouping."""
    return latest_posts(t.submissions.join(t.annotations.select(F.col("post_id").alias("id")), "id", "left_semi"))


def run_high_risk_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts counted by (high-risk term rule fired, annotators' majority label)."""
    t = Tables(spark, data_dir)
    labels = majority_labels(t.annotations)
    posts = count_risk_terms(annotated_posts(t), ordered_terms(t.term_lists, HIGH_RISK), [])
    joined = posts.select(F.col("id").alias("post_id"), (F.col("high_risk_matches") > 0).alias("rule_high_risk")) \
        .join(labels, "post_id", "inner")
    return joined.groupBy("rule_high_risk", "majority_label").agg(F.count(F.lit(1)).alias("posts"))


def risk_classifier_pipeline(stop_words: list[str], num_features: int = 1 << 18):
    """An MLlib pipeline: tokens, stop words, hashed term counts, IDF, multinomial logistic regression.

    The label column holds the tier's index in :data:`TIERS`.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover

    return Pipeline(stages=[
        RegexTokenizer(inputCol="full_text", outputCol="tokens", pattern=r"[^\p{L}\p{N}_']+", toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=stop_words),
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=50, regParam=0.01),
    ])


def _tier_array() -> Column:
    return F.array(*[F.lit(t) for t in TIERS])


def train_risk_classifier(posts: DataFrame, labels: DataFrame, stop_words: list[str]):
    """Fit the tier model on posts with a majority label; returns the fitted pipeline."""
    train = (posts.join(labels, posts["id"] == labels["post_id"], "inner")
             .select("id", "full_text",
                     (F.array_position(_tier_array(), F.col("majority_label")) - 1).cast("double").alias("label"))
             .filter(F.col("label") >= 0))
    return risk_classifier_pipeline(stop_words).fit(train)


def predict_risk(model, posts: DataFrame) -> DataFrame:
    """``(id, predicted_risk, confidence)`` for every post."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(posts.select("id", "full_text"))
    return scored.select(
        "id",
        F.element_at(_tier_array(), F.col("prediction").cast("int") + 1).alias("predicted_risk"),
        F.array_max(vector_to_array("probability")).alias("confidence"))


def run_train_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a tier classifier from annotators' majority labels and predict a tier for every post."""
    t = Tables(spark, data_dir)
    text = full_text().alias("full_text")
    model = train_risk_classifier(annotated_posts(t).select("id", text), majority_labels(t.annotations), ordered_terms(t.term_lists, STOP))
    return predict_risk(model, latest_posts(t.submissions).select("id", text))
