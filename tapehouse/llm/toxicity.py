"""Toxicity filtering: fit the recurrent classifier on a bounded sample of labelled documents, then score the corpus."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.corpus import row_key, to_utf8_bytes
from tapehouse.llm.toxicity_model import ToxicityModel, TrainingConfig, train
from tapehouse.operators.joins import lookup_join, union_all

DEFAULT_THRESHOLD = 0.5
MAX_SAMPLE_DOCUMENTS = 6_000
MAX_SAMPLE_BYTES = 20 * 2**20
VOCABULARY_SIZE = 60_000

_SAMPLE_SCHEMA = pa.schema(
    {"key": pa.binary(), "text": pa.binary(), "toxic": pa.bool_()}
)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = MAX_SAMPLE_DOCUMENTS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the output of `sample_training_data`. With no toxic examples, it predicts every text as clean.

    Training needs about ten times the sample size in memory, so it runs on an executor and only the model is collected.
    """

    def fit(batches: Iterable[pa.RecordBatch]) -> ToxicityModel:
        sample = pa.Table.from_batches(
            [batch.cast(_SAMPLE_SCHEMA) for batch in batches], _SAMPLE_SCHEMA
        ).sort_by("key")
        return train(
            sample["text"].combine_chunks(),
            np.array(sample["toxic"], bool),
            VOCABULARY_SIZE,
            training,
        )

    def fit_and_serialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"model": [pickle.dumps(fit(batches))]})

    sample = sample_training_data(docs, labels, sample_documents, sample_bytes)
    model_rows = (
        sample.repartition(1).mapInArrow(fit_and_serialize, "model binary").collect()
    )
    return pickle.loads(model_rows[0].model) if model_rows else fit([])


def sample_training_data(
    docs: DataFrame, labels: DataFrame, sample_documents: int, sample_bytes: int
) -> DataFrame:
    """Sample full texts from `docs` joined to `labels` (`doc_id`, `toxic`), returning `key`, `text` and `toxic`.

    Sampling is hash-based and stratified: at most `sample_documents` texts and `sample_bytes` bytes, with up to a third
    of each limit for toxic texts and two thirds for clean ones. Null ids and null labels are ignored, an id with
    conflicting labels is treated as toxic, and duplicate rows count once.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    keyed_docs = docs.select(
        "doc_id", row_key().alias("key"), to_utf8_bytes().alias("text")
    )
    doc_sizes = keyed_docs.select("doc_id", "key", F.length("text").alias("size"))
    labelled = (
        lookup_join(doc_sizes, doc_labels, ["doc_id"], "inner")
        .select("key", "size", "toxic")
        .distinct()
    )

    quotas = {
        toxic: (sample_documents * n // 3, sample_bytes * n // 3)
        for toxic, n in ((True, 1), (False, 2))
    }
    candidates = union_all(
        labelled.filter((F.col("toxic") == toxic) & (F.col("size") <= max_bytes))
        .orderBy("key")
        .limit(max_docs)
        for toxic, (max_docs, max_bytes) in quotas.items()
    ).collect()
    sampled_rows = []
    for toxic, (_, max_bytes) in quotas.items():
        rows = sorted(row for row in candidates if row.toxic == toxic)
        sampled_rows += [
            row
            for row, total in zip(rows, accumulate(row.size for row in rows))
            if total <= max_bytes
        ]

    sampled_keys = F.broadcast(
        docs.sparkSession.createDataFrame(sampled_rows, labelled.schema)
    )
    return keyed_docs.join(sampled_keys, "key").select(*_SAMPLE_SCHEMA.names).distinct()


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each row, returning `doc_id`, a `score` from 0 to 1, and `predicted` (1 if `score >= threshold`, else 0).

    Every window is scored, regardless of text length. Null texts and texts without words score zero, and identical
    texts get the same score. Ids may be null or duplicated, other columns are ignored, and empty input gives no rows.
    """
    scored = docs.select("doc_id", _score_column(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Drop the rows that `score_toxicity` predicts as toxic, leaving the rest unchanged."""
    return docs.filter(_score_column(docs, model) < threshold)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.score(texts))

    return toxicity(to_utf8_bytes())
