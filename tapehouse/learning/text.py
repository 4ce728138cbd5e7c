"""Bag-of-words naive Bayes classifiers for article sentiment and company sectors."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.functions.sentiment import LABELS
from tapehouse.learning.saved_models import load_model, save_model
from tapehouse.models.series import filter_not_null, get_latest_snapshots
from tapehouse.operators.dedupe import collect_categories, max_row_per_key
from tapehouse.operators.joins import broadcast_if_small, lookup_join
from tapehouse.schemas import COMPANY_INFO_DATA, NEWS_DATA
from tapehouse.session import materialize
from tapehouse.sinks.warehouse import Warehouse
from tapehouse.sources.tables import read_table

SENTIMENT_MODEL = "news_sentiment"

# Feature hashing avoids building a vocabulary and bounds the model size at labels times buckets.
WORD_BUCKETS = 2**15

# Additive smoothing pseudocount. The default of 1 would outweigh the word counts of a small training set.
SMOOTHING = 0.1

# Companies whose symbol's MD5 starts with one of these digits form a 25% holdout set.
HOLDOUT_DIGITS = ("0", "1", "2", "3")


def words(*names: str) -> Column:
    """Tokenise the named columns into lower-case words. Empty text yields one empty token, so it can be classified."""
    return F.split(F.lower(F.concat_ws(" ", *names)), r"\P{L}+")


def fit_classifier(examples: DataFrame) -> PipelineModel | None:
    """Fit a classifier on `words` for a small, fixed label set. Return None if there are no examples.

    Complement naive Bayes is robust to class imbalance (Rennie et al., 2003).
    """
    labels = collect_categories(examples, "label")
    if not labels:
        return None
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS),
        NaiveBayes(modelType="complement", smoothing=SMOOTHING, labelCol="number"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    indexed = examples.withColumn(
        "number", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    return Pipeline(stages=stages).fit(indexed)


def classify(
    df: DataFrame, model: PipelineModel | None, name: str, default: str | None = None
) -> DataFrame:
    """Replace `words` with the predicted label in column `name`. Without a model, every row gets `default`."""
    if model is None:
        return df.withColumn(name, F.lit(default).cast("string")).drop("words")
    return (
        model.transform(df)
        .select(*df.columns, F.col("predicted").alias(name))
        .drop("words")
    )


def classify_by_counts(df: DataFrame, key: str, examples: DataFrame) -> DataFrame:
    """Predict a `label` from each key's `words`, supporting free-text labels of any cardinality.

    Uses complement naive Bayes with the model stored as a sparse table of counts. Among labels that share no word
    with a document, only the one with the fewest training words can score highest, so the rest are pruned.
    """
    counts = materialize(
        examples.select("label", F.explode("words").alias("word"))
        .groupBy("label", "word")
        .count()
    )
    total_words, vocab_size = counts.agg(
        F.sum("count"), F.count_distinct("word")
    ).first()
    log_complement_total = F.log(
        (total_words or 0) - F.sum("count") + SMOOTHING * vocab_size
    )
    labels = materialize(
        counts.groupBy("label").agg(log_complement_total.alias("per_word"))
    )
    word_totals = counts.groupBy("word").agg(
        (F.sum("count") + SMOOTHING).alias("everywhere")
    )
    weight = -F.log1p(-F.col("count") / F.col("everywhere"))
    weights = materialize(
        lookup_join(counts, word_totals, ["word"]).select(
            "word", "label", weight.alias("weight")
        )
    )

    docs = df.select(key, "words", F.size("words").alias("length"))
    matches = lookup_join(
        docs.withColumn("word", F.explode("words")),
        broadcast_if_small(weights),
        ["word"],
        "inner",
    )
    fallback_label = labels.agg(F.max(F.struct("per_word", "label"))["label"]).first()[
        0
    ]
    fallback = docs.select(
        key, "length", F.lit(fallback_label).cast("string"), F.lit(0.0)
    )
    grouped = (
        matches.select(key, "length", "label", "weight")
        .union(fallback)
        .groupBy(key, "length", "label")
    )
    candidates = lookup_join(
        grouped.agg(F.sum("weight").alias("weight")), labels, ["label"], "inner"
    )
    scores = candidates.withColumn(
        "score", F.col("weight") + F.col("length") * F.col("per_word")
    )
    return scores.groupBy(key).agg(
        F.max(F.struct("score", "label"))["label"].alias("label")
    )


def label_articles(warehouse: Warehouse, articles: DataFrame) -> DataFrame:
    """Add `predicted_label` from each article's `title` and `summary`, using the saved model without retraining."""
    model = load_model(warehouse, SENTIMENT_MODEL)
    return classify(
        articles.withColumn("words", words("title", "summary")),
        model,
        "predicted_label",
    )


def train_sentiment_model(
    warehouse: Warehouse, news: DataFrame, cutoff: date
) -> DataFrame:
    """Fit and save a model on articles published before `cutoff`, and return predictions for those from `cutoff` on.

    Articles are deduplicated by URL across tickers, so no URL appears in both the training and test sets.
    """
    stored_label = F.col("overall_sentiment_label")
    articles = materialize(
        filter_not_null(
            max_row_per_key(filter_not_null(news, "url").drop("symbol"), ["url"]),
            "time_published",
        ).select(
            "url",
            F.when(stored_label.isin(*LABELS), stored_label).alias("label"),
            words("title", "summary").alias("words"),
            (F.col("time_published") >= cutoff).alias("is_later"),
        )
    )
    model = fit_classifier(
        filter_not_null(articles, "label").filter(~F.col("is_later"))
    )
    if model:
        save_model(warehouse, SENTIMENT_MODEL, model)
    return classify(
        articles.filter("is_later").drop("is_later"),
        model,
        "predicted_label",
        default="Neutral",
    )


def predict_sectors(overviews: DataFrame) -> DataFrame:
    """Predict a sector from the description for held-out companies and those with a null sector."""
    is_held_out = F.substring(F.md5("symbol"), 1, 1).isin(*HOLDOUT_DIGITS)
    should_score = is_held_out | F.col("sector").isNull()
    latest = get_latest_snapshots(overviews, "description", "sector")
    companies = materialize(
        latest.select("symbol", "sector", words("description").alias("words"))
    )
    to_score = companies.filter(should_score)
    examples = companies.filter(~should_score).withColumnRenamed("sector", "label")
    predictions = classify_by_counts(to_score, "symbol", examples).withColumnRenamed(
        "label", "predicted_sector"
    )
    return to_score.drop("words").join(predictions, "symbol", "left")


def news_sentiment_classifier(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2024, 12, 1),
    target: str | None = None,
) -> DataFrame:
    """Return stored and predicted sentiment for articles since `cutoff`, saving the model to the `target` warehouse."""
    return train_sentiment_model(
        Warehouse.at_or_scratch(spark, target),
        read_table(spark, folder, NEWS_DATA),
        cutoff,
    )


def company_sector_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a sector for each company without one, and for a 25% holdout set used for evaluation."""
    return predict_sectors(read_table(spark, folder, COMPANY_INFO_DATA))
