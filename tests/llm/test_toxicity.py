from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapehouse.llm.corpus import in_fold
from tapehouse.llm.queries import toxicity_scores
from tapehouse.llm.recurrent import backward, forward, init_weights
from tapehouse.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    sample_training_data,
)
from tapehouse.llm.toxicity_model import TrainingConfig
from tests.llm.corpora import (
    LABELS_SCHEMA,
    create_documents_df,
    insulting,
    make_edge_case_rows,
    prose,
    sort_rows,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, (insulting if doc_id % 4 == 0 else prose)(rng, rng.randint(20, 300)))
        for doc_id in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100, 400)] + [
        (None, 1),
        (0, 0),
        (1, 1),
        (3, None),
        (100, 0),
        (7, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows + make_edge_case_rows())
    )
    return fit_toxicity(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        training=TrainingConfig(steps=150),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in init_weights(rng, 3, 4, 2).items()
    }
    embeddings = rng.normal(size=(5, 2, 3))
    token_mask = np.arange(5)[:, None] < [5, 3]
    d_logits = np.array([0.7, -1.3])
    gradients, d_embeddings = backward(
        weights, forward(weights, embeddings, token_mask, traced=True)[1], d_logits
    )
    for values, gradient in [
        (embeddings, d_embeddings),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-5, -2e-5, 1e-5):
                values[index] += delta
                losses.append(forward(weights, embeddings, token_mask)[0] @ d_logits)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-7
            )


def test_detects_short_toxic_passage_at_any_position_in_long_text(model):
    rng = random.Random(2)
    clean_words = words(rng, 20_000)
    passage = insulting(rng, 12)
    texts = [
        " ".join([*clean_words[:pos], passage, *clean_words[pos:]])
        for pos in (0, 23, 31, 9_999, 20_000)
    ]
    *toxic_scores, clean_score = model.score(
        pa.array([*texts, " ".join(clean_words)], pa.binary())
    )
    assert min(toxic_scores) > 0.5 > clean_score


def test_character_features_detect_unseen_spellings(model):
    rng = random.Random(3)
    obfuscated_text = f"{prose(rng, 30)} GRONKWITTS, {prose(rng, 5)} xsnurfblat-ish plixwarty {prose(rng, 30)}"
    assert model.score(pa.array([obfuscated_text], pa.binary()))[0] > 0.5


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark, model):
    rows = [*make_edge_case_rows(), (50, insulting(random.Random(4), 80), None)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    scores = score_toxicity(docs_df, model).collect()
    assert sort_rows(row[::2] for row in scores) == sort_rows(
        (row[0], int(row[0] == 50)) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert [row.score for row in scores if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    assert sort_rows(drop_toxic(docs_df, model).collect()) == sort_rows(
        docs_df.filter("NOT doc_id <=> 50").collect()
    )


@pytest.mark.parametrize(
    "most_documents, most_bytes, toxic", [(30, 9_000, 10), (6_000, 1_500, 5)]
)
def test_training_sample_respects_limits_without_truncating_texts(
    spark, most_documents, most_bytes, toxic
):
    docs_df = create_documents_df(
        spark,
        [(doc_id, f"{doc_id:0100}") for doc_id in range(200)] * 2
        + [(200, "x" * 9_000)],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(201)], LABELS_SCHEMA
    )
    sample = sample_training_data(
        docs_df, labels_df, most_documents, most_bytes
    ).collect()
    assert (len(sample), len({row.text for row in sample})) == (3 * toxic, 3 * toxic)
    assert sum(row.toxic for row in sample) == toxic
    assert all((len(row.text), int(row.text) % 2) == (100, row.toxic) for row in sample)


def test_scores_are_independent_of_batching(model, monkeypatch):
    rng = random.Random(5)
    texts = [
        rng.choice([prose, insulting])(rng, rng.randint(1, 200)) for _ in range(60)
    ]
    unbatched_scores = [model.score(pa.array([text], pa.binary()))[0] for text in texts]
    monkeypatch.setattr("tapehouse.llm.batches.SLICE_BYTES", 5_000)
    monkeypatch.setattr("tapehouse.llm.toxicity_model._GRAMS_AT_ONCE", 77)
    assert model.score(pa.array(texts, pa.binary())) == pytest.approx(
        unbatched_scores, abs=1e-5
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    data_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_label = F.when(in_fold(5, 0), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    predictions_df = (
        toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    recall_by_class = dict(
        predictions_df.groupBy("toxic")
        .agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int")))
        .collect()
    )
    assert recall_by_class[0] > 0.97 and recall_by_class[1] > 0.85


def test_untrained_model_drops_nothing_and_empty_input_returns_no_rows(spark):
    untrained_model = fit_toxicity(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert drop_toxic(
        create_documents_df(spark, make_edge_case_rows()), untrained_model
    ).count() == len(make_edge_case_rows())
    assert (
        score_toxicity(create_documents_df(spark, []), untrained_model).collect() == []
    )
