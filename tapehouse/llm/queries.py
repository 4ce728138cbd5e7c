"""Named queries for the corpus operators. Each takes a SparkSession and a data directory and uses default settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapehouse.llm.class_model import fit_class_model, score_documents
from tapehouse.llm.corpus import in_fold, read_corpus_table
from tapehouse.llm.extraction import extract_main_text, fit_extractor
from tapehouse.llm.line_quality import assess_quality
from tapehouse.llm.packing import pack_documents
from tapehouse.llm.repeats import PASSAGE_WORDS, cut_repeated_spans
from tapehouse.llm.simhash import (
    find_near_duplicate_clusters,
    find_near_duplicate_groups,
)
from tapehouse.llm.tokenizer import Tokenizer
from tapehouse.llm.toxicity import fit_toxicity, score_toxicity
from tapehouse.llm.toxicity_model import ToxicityModel
from tapehouse.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, classify_urls

# Default crawl policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Holdout split excluded from each model's training data, as (number of folds, fold index).
TOXICITY_HOLDOUT = (5, 0)
LANGUAGE_MODEL_HOLDOUT = (7, 2)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document byte and span counts for repeated 400-byte substrings, and a hash of the remaining text.

    Also reports repeated passages of more than 50 words, including those with too few bytes to be removed.
    """
    deduplicated = cut_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    )
    removed_bytes = _total_length("removed")
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.col("removed").alias("removed_spans"),
        (F.size("passages") > 0).alias("has_repeated_passage"),
        _total_length("passages").alias("n_passage_bytes"),
        F.col("passages").alias("passage_spans"),
    )


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def url_trie_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in `URL_RULES`, and whether it is allowed."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"),
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, keeping near duplicates in separate sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(docs, cluster=find_near_duplicate_clusters(docs))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_frequency_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, boilerplate lines, and whether it passes the filter."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a class-based model fit on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = fit_class_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def labelled_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents in `data_dir`, excluding the holdout fold."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT)
    )
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    scores = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        labelled_toxicity_model(spark, data_dir),
    )
    return scores.select(
        "doc_id", in_fold(*TOXICITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts, comments and markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages))


def sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Return each document's token IDs and the text decoded from them."""
    return Tokenizer(spark, model_file).round_trip(
        read_corpus_table(spark, data_dir, "documents")
    )
