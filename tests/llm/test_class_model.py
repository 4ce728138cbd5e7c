from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tapehouse.definitions import build_definition_sql
from tapehouse.llm import class_model
from tapehouse.llm.class_model import (
    ClassModelSettings,
    fit_class_model,
    score_documents,
)
from tapehouse.llm.queries import class_model_scores
from tapehouse.llm.word_classes import compute_assignment_gains, log_likelihood
from tapehouse.operators.key_filter import KeyFilter
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, recorded_plans

GRAMMAR = [
    ["the", "a", "my"],
    ["cat", "dog", "fox", "hen", "owl"],
    ["sees", "bites", "likes", "fears"],
]


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(category) for _ in range(count) for category in GRAMMAR)


def tokenize(text: str | None) -> list[str | None]:
    return [*(word.decode() for word in (text or "").encode().lower().split()), None]


def test_assignment_gain_equals_log_likelihood_delta():
    rng = np.random.default_rng(0)
    transitions, (outgoing, incoming), self_loops = (
        rng.integers(0, 9, (5, 5)).astype(float),
        rng.integers(0, 5, (2, 5)),
        3,
    )
    expected = []
    for target_class in range(5):
        updated = transitions.copy()
        updated[target_class] += outgoing
        updated[:, target_class] += incoming
        updated[target_class, target_class] += self_loops
        expected.append(log_likelihood(updated))
    assert np.diff(
        compute_assignment_gains(transitions, outgoing, incoming, self_loops)
    ) == pytest.approx(np.diff(expected))


def test_model_learns_grammar_classes_and_word_order(spark):
    rng = random.Random(1)
    model = fit_class_model(
        create_documents_df(
            spark, [(n, generate_sentences(rng, 20)) for n in range(40)]
        ),
        ClassModelSettings(classes=4),
    )
    assert sorted(sorted(set(model.classes_of(category))) for category in GRAMMAR) == [
        [1],
        [2],
        [3],
    ]
    held_out_text = generate_sentences(rng, 30)
    reversed_text = " ".join(reversed(held_out_text.split()))
    forward, backward = sorted(
        score_documents(
            create_documents_df(spark, [(1, held_out_text), (2, reversed_text)]), model
        ).collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    assert (
        backward.score < forward.base_score < forward.score and forward.perplexity < 5
    )


@pytest.mark.parametrize("broadcast_words", [0, 200_000])
def test_edge_case_scores_match_brute_force_regardless_of_broadcast_limit(
    spark, broadcast_words
):
    rows = make_edge_case_rows(long_words=5_000)
    train_rows = rows[:7] + rows[10:13]
    settings = ClassModelSettings(
        classes=6, passes=2, smoothing=0.5, broadcast_words=broadcast_words
    )
    model = fit_class_model(
        with_conflicting_columns(create_documents_df(spark, train_rows)), settings
    )

    vocabulary = sorted({token for row in rows for token in tokenize(row[1])[:-1]})
    class_ids = {None: 0, **dict(zip(vocabulary, model.classes_of(vocabulary)))}
    corpus = [token for row in train_rows for token in tokenize(row[1])]
    counts = Counter(corpus)
    class_counts = Counter(map(class_ids.get, corpus))
    transitions = Counter(
        (class_ids[a], class_ids[b]) for a, b in zip([None, *corpus], corpus)
    )
    vocab_sizes = Counter(class_ids[word] for word in counts if word is not None)

    def bigram_probability(previous: str | None, word: str | None) -> float:
        prior = (class_counts[class_ids[word]] + 1) / (len(corpus) + 6)
        transition = (transitions[class_ids[previous], class_ids[word]] + prior) / (
            class_counts[class_ids[previous]] + 1
        )
        emission = (counts[word] + 0.5) / (
            class_counts[class_ids[word]] + 0.5 * (vocab_sizes[class_ids[word]] + 1)
        )
        return (0.95 * transition + 0.05 * prior) * emission

    expected = [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(
                math.log10(
                    (counts[token] + 0.5) / (len(corpus) + 0.5 * (len(counts) + 1))
                )
                for token in tokens
            ),
            sum(map(math.log10, map(bigram_probability, [None, *tokens], tokens))),
        )
        for tokens in (tokenize(row[1]) for row in rows)
    ]
    actual = score_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    ).collect()
    assert np.array(sorted(row[1:5] for row in actual)) == pytest.approx(
        np.array(sorted(expected))
    )


def test_clusters_every_frequent_word_in_large_vocabulary(spark):
    text = " ".join(f"w{n}" for n in range(17_000))
    docs_df = create_documents_df(
        spark, [(doc_id, text + " rare" * (doc_id > 0)) for doc_id in range(20)]
    )
    model = fit_class_model(docs_df, ClassModelSettings(classes=4, passes=1))
    assert (model.lexicon.value.clustered, model.class_words.sum()) == (17_000, 17_001)


def test_clusters_long_words_with_same_suffix_individually_regardless_of_broadcast_limit(
    spark, narrow_lanes, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 2,
        }
    )
    rng, suffix = random.Random(1), "x" * 70
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_sentences(rng, 20)} ".replace(" ", f"{suffix} "))
            for n in range(40)
        ],
    )
    vocabulary = [word + suffix for category in GRAMMAR for word in category]
    scores = []
    for broadcast_words in (5, 200_000):
        model = fit_class_model(
            docs_df,
            ClassModelSettings(classes=13, passes=1, broadcast_words=broadcast_words),
        )
        classes = model.classes_of(vocabulary)
        assert len(set(classes)) >= len(GRAMMAR)
        assert model.class_words.tolist() == np.bincount(classes, minlength=13).tolist()
        scores.append(
            [row.score for row in sorted(score_documents(docs_df, model).collect())]
        )
    assert scores[0] == pytest.approx(scores[1])


def test_training_excludes_rare_words_from_join_without_changing_scores(
    spark, monkeypatch
):
    rng = random.Random(2)
    original_join = class_model._join_unlisted
    joined_words = []
    rows = [
        (
            n,
            f"{generate_sentences(rng, 10)} once{n} the cat the {generate_sentences(rng, 10)}",
        )
        for n in range(40)
    ]
    docs_df = create_documents_df(spark, rows)
    settings = ClassModelSettings(classes=6, passes=1)
    expected = sorted(
        score_documents(docs_df, fit_class_model(docs_df, settings)).collect()
    )

    def join_spy(tokens_df, counts_df):
        joined_words.extend(bytes(row.word) for row in tokens_df.collect())
        return original_join(tokens_df, counts_df)

    with monkeypatch.context() as patch:
        patch.setattr(class_model, "_join_unlisted", join_spy)
        model = fit_class_model(docs_df, replace(settings, broadcast_words=3))
    assert set(joined_words) == {
        word.encode() for category in GRAMMAR[1:] for word in category
    }
    assert np.array(sorted(score_documents(docs_df, model).collect())) == pytest.approx(
        np.array(expected)
    )


def test_training_reads_each_text_only_twice_when_clustered_words_are_joined(spark):
    rng = random.Random(4)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs_df = create_documents_df(
        spark, [(n, generate_sentences(rng, 10)) for n in range(40)]
    ).withColumn("text", count_reads("text"))
    model = fit_class_model(
        docs_df, ClassModelSettings(classes=6, passes=1, broadcast_words=3)
    )
    assert model.overflow is not None and (model.tokens, read_count.value) == (
        40 * 31,
        2 * 40,
    )


def test_rescores_joined_words_in_python_once_per_document_without_changing_scores(
    spark, monkeypatch
):
    rng = random.Random(5)
    original_changed_pairs = class_model._changed_pairs
    rescored_count = spark.sparkContext.accumulator(0)
    vocabulary = ["the", "a", "my"] * 4 + GRAMMAR[1] + GRAMMAR[2]
    rows = [
        (n, " ".join(rng.choices([*vocabulary, f"rare{n}"], k=60))) for n in range(40)
    ]
    rows += [(40, "cat"), (41, "dog"), (41, "dog"), (42, None), (43, "fox hen")]
    train_df = create_documents_df(spark, rows)
    settings = ClassModelSettings(classes=6, passes=1)
    eval_df = create_documents_df(spark, [*rows, (44, "owl unseen cat the unseen")])
    expected = sorted(
        score_documents(eval_df, fit_class_model(train_df, settings)).collect()
    )
    model = fit_class_model(train_df, replace(settings, broadcast_words=3))

    def changed_pairs_spy(reassigned):
        rescored_count.add(len(reassigned))
        return original_changed_pairs(reassigned)

    monkeypatch.setattr(class_model, "_changed_pairs", changed_pairs_spy)
    assert np.array(sorted(score_documents(eval_df, model).collect())) == pytest.approx(
        np.array(expected), rel=1e-12
    )
    assert 0 < rescored_count.value <= len(expected)


def test_scoring_joins_rare_words_without_context_and_preserves_edge_case_scores(
    spark, monkeypatch
):
    rng = random.Random(6)
    original_join = class_model._join_unlisted
    columns_by_word = {}
    rows = [
        (
            n,
            f"{generate_sentences(rng, 10)} once{n} the cat the {generate_sentences(rng, 10)}",
        )
        for n in range(40)
    ]
    rows += [
        (None, "fox hen"),
        (40, None),
        (41, ""),
        (42, "once1"),
        (42, "once1"),
        (42, "owl"),
    ]
    docs_df = create_documents_df(spark, rows)
    settings = ClassModelSettings(classes=6, passes=1)
    expected_df = score_documents(docs_df, fit_class_model(docs_df, settings))
    model = fit_class_model(docs_df, replace(settings, broadcast_words=3))

    def join_spy(tokens_df, counts_df):
        columns_by_word.update(
            (bytes(row.word), set(tokens_df.columns)) for row in tokens_df.collect()
        )
        return original_join(tokens_df, counts_df)

    monkeypatch.setattr(class_model, "_join_unlisted", join_spy)
    assert_same_rows(score_documents(docs_df, model), expected_df)
    assert columns_by_word[b"once1"] == {"serial", "word"}
    assert columns_by_word[b"cat"] == {"serial", "word", "place", "before", "after"}

    full_filter = KeyFilter(model.counts, ["word"])
    assert_same_rows(
        score_documents(docs_df, replace(model, overflow=full_filter)), expected_df
    )


@pytest.mark.parametrize(
    ("partition_bytes", "is_sorted"), [("1m", False), ("1b", True)]
)
def test_scoring_sorts_tokens_only_if_the_join_has_large_partitions(
    spark, configure, partition_bytes, is_sorted
):
    docs_df = create_documents_df(
        spark, [(doc_id, f"once{doc_id} twice{doc_id // 2}") for doc_id in range(40)]
    )
    model = fit_class_model(docs_df, ClassModelSettings(passes=1, broadcast_words=0))
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes})
    with recorded_plans(spark) as plans:
        assert [row.n_known for row in score_documents(docs_df, model).collect()] == [
            3
        ] * 40
    assert (
        bool(re.search(r"\) Sort \[codegen.*\nInput .*word#", "\n".join(plans)))
        == is_sorted
    )


@pytest.mark.parametrize("count", [2**16 - 1, 2**16, 200_000])
def test_high_frequency_bigram_counts_are_exact(spark, count):
    model = fit_class_model(
        create_documents_df(spark, [(1, "tick tock " * count)]),
        ClassModelSettings(classes=3, passes=1),
    )
    assert model.transitions.tolist() == [[0, 1, 0], [0, 0, count], [1, count - 1, 0]]


def test_hot_word_too_long_to_broadcast_scores_same_as_short_word(spark, narrow_lanes):
    docs_df = create_documents_df(
        spark,
        [
            (doc_id, f"{'long' * 30 if doc_id % 2 else 'short'} " * 5)
            for doc_id in range(20)
        ],
    )
    actual = score_documents(
        docs_df, fit_class_model(docs_df, ClassModelSettings(passes=1))
    ).collect()
    assert [row.n_known for row in actual] == [6] * 20
    assert [row.base_score for row in actual] == pytest.approx(
        [math.log10((51 / 124) ** 5 * 21 / 124)] * 20
    )


def test_sample_matches_reference_sql_and_model_beats_unigram_baseline_on_held_out_text(
    spark, data_root
):
    folder = str(data_root / "sf0.01")
    table = spark.read.parquet(f"{folder}/documents.parquet").toArrow()
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in table["doc_id"].to_pylist()
    ]
    connection = duckdb.connect()
    connection.register("documents", table.append_column("held_out", [held_out]))
    expected = sorted(connection.sql(build_definition_sql("unigram_scores")).fetchall())
    actual = sorted(class_model_scores(spark, folder).collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected]
    )
    assert np.mean([row.score > row.base_score for row in actual if row.held_out]) > 0.9


def test_handles_empty_training_and_scoring_input(spark):
    model = fit_class_model(
        create_documents_df(spark, []), ClassModelSettings(passes=1)
    )
    (row,) = score_documents(
        create_documents_df(spark, [(1, "never seen")]), model
    ).collect()
    assert row[:4] == (1, 3, 0, 0.0) and row.perplexity == pytest.approx(
        model.settings.classes
    )
    assert score_documents(create_documents_df(spark, []), model).collect() == []
