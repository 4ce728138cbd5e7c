"""From raw documents to packed training sequences: filter, de-duplicate and pack.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its output is
materialised to shared storage and read back, so executor loss never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapehouse.llm.corpus import prepare_session, read_corpus_table, materialise
from tapehouse.llm.line_quality import apply_quality_filter
from tapehouse.llm.packing import pack_documents
from tapehouse.llm.queries import labelled_toxicity_model
from tapehouse.llm.repeats import deduplicate_substrings
from tapehouse.llm.simhash import drop_near_duplicates
from tapehouse.llm.toxicity import drop_toxic
from tapehouse.session import build_session

# Minimum match length for substring deduplication. Passages of over 50 words are rarely shorter than this.
PASSAGE_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are too short, repetitive or lose too much text."""
    prepare_session(spark)
    return apply_quality_filter(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in `sf_dir`."""
    prepare_session(spark)
    return drop_toxic(docs, labelled_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    prepare_session(spark)
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of long substrings that are still duplicated in the corpus."""
    prepare_session(spark)
    return deduplicate_substrings(docs, PASSAGE_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    prepare_session(spark)
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
