"""Document scoring with a Brown class model: P(word | previous) = P(class | previous class) * P(word | class).

Texts are tokenised by lowercasing A-Z, splitting on ASCII whitespace and appending one end token.

Every training token is counted, and exact word counts are stored in a table that grows with the corpus. Only the most
frequent words are broadcast, as the lexicon; the remaining ("unlisted") words are looked up with a join. Every word
that meets the minimum count is its own clustering unit, with no cap on their number. Rare words have too little context
to be clustered individually, so all rare words in the same suffix bucket share one unit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.batches import (
    TokenisedTexts,
    get_bytes_and_offsets,
    sizes_to_offsets,
    split_words,
    iter_text_slices,
)
from tapehouse.llm.corpus import materialise, to_utf8_bytes
from tapehouse.llm.word_classes import (
    END_ID,
    PACKED_BIGRAMS_SCHEMA,
    BigramCounts,
    fit_word_classes,
    aggregate_neighbour_counts,
    count_and_pack_bigrams,
)
from tapehouse.operators.joins import salted_join, union_all
from tapehouse.operators.key_filter import KeyFilter
from tapehouse.session import cached, default_setting

_ENDING_BYTES, _ENDINGS = 3, 1_021
_MAX_BROADCAST_WORD_BYTES = 64
_ROW_IDS_PER_PARTITION = 2**33
_CONTEXT_FIELDS = ("place", "before", "ending", "after")
_UNLISTED_SCHEMA = "unlisted array<struct<word: binary, place: int, before: int, ending: int, after: int>>"
# Sentinel `place` for an unlisted token between two listed ones. It need not be grouped with the rest of its text.
_ISOLATED = -1
# Bigram count deltas when a token is reassigned from its suffix bucket to its own unit.
_BIGRAM_DELTAS = (
    ("before", "ending", -1),
    ("ending", "after", -1),
    ("before", "unit", 1),
    ("unit", "after", 1),
)

_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HASH_JOIN_BYTES = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


@dataclass(frozen=True)
class ClassModelSettings:
    """Model size and smoothing hyperparameters.

    Words that occur at least `min_count` times are clustered individually. `smoothing` is added to the count of every
    word, and of one unknown word per class. `backoff` is the weight of the class priors in each transition probability.
    `broadcast_words` limits the broadcast size, and has no effect on any word's count or unit.
    """

    classes: int = 48
    passes: int = 8
    min_count: int = 20
    smoothing: float = 1.0
    backoff: float = 0.05
    broadcast_words: int = 200_000


@dataclass(frozen=True)
class Lexicon:
    """Lookup keys and counts of the most frequent words, in descending order of frequency.

    Each of the corpus's `clustered` most frequent words has its own unit, even if the lexicon lists fewer words.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int

    @property
    def units(self) -> int:
        return 1 + self.clustered + _ENDINGS

    @property
    def least_count(self) -> int:
        """The count threshold: a word is in the lexicon if and only if it occurs at least this often."""
        return int(self.counts.min(initial=np.iinfo(np.int64).max))

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's unit and count. Unlisted words get their suffix unit and a count of zero."""
        # Arrow builds a hash table on every call, so build it from the slice's words rather than the larger lexicon.
        positions = (
            pc.index_in(self.words, _word_keys(words).cast(self.words.type))
            .fill_null(-1)
            .to_numpy()
        )
        ranks = np.full(len(words), len(self.words))
        matched_ranks = np.flatnonzero(positions >= 0)
        ranks[positions[matched_ranks]] = matched_ranks
        has_own_unit = ranks < min(self.clustered, len(self.words))
        return (
            1 + np.where(has_own_unit, ranks, self.clustered + _ending_buckets(words)),
            np.append(self.counts, 0)[ranks],
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted Brown class model. The arrays are indexed by unit or by class.

    `counts` has one row (`word`, `count`, `unit`) per training word. `unit` is set for individually clustered words
    missing from the lexicon, and is otherwise null. If any such words exist, `overflow` is a key filter over them.
    """

    counts: DataFrame
    lexicon: Broadcast
    assigned: np.ndarray
    transitions: np.ndarray
    class_words: np.ndarray
    settings: ClassModelSettings
    overflow: KeyFilter | None

    @property
    def tokens(self) -> int:
        return int(self.transitions.sum())

    @property
    def texts(self) -> int:
        return int(self.transitions[END_ID].sum())

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each lowercase word, including out-of-vocabulary words."""
        word_bytes = [word.encode() for word in words]
        overflow_counts = self.counts.filter(
            F.col("word").isin(word_bytes) & F.col("unit").isNotNull()
        )
        overflow_units = {
            bytes(row.word): row.unit for row in overflow_counts.collect()
        }
        encoded = pa.array(word_bytes, pa.binary()).dictionary_encode()
        units = self.lexicon.value.look_up(encoded.dictionary)[0][
            encoded.indices.to_numpy()
        ]
        return self.assigned[list(map(overflow_units.get, word_bytes, units))].tolist()

    def step_weights(self) -> np.ndarray:
        """Return class transition weights that, multiplied by a word's smoothed count, give P(word | previous)."""
        class_counts = self.transitions.sum(axis=1)
        priors = (class_counts + 1) / (class_counts + 1).sum()
        observed_probs = (self.transitions + priors) / (class_counts[:, None] + 1)
        transition_probs = (
            1 - self.settings.backoff
        ) * observed_probs + self.settings.backoff * priors
        return transition_probs / (
            class_counts + self.settings.smoothing * (self.class_words + 1)
        )


def fit_class_model(
    docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
) -> ClassModel:
    """Fit a class model by counting and clustering the words of all texts, without sampling or truncation.

    Null texts are treated as empty, duplicate rows are each counted, and empty input gives a uniform model. Words with
    equal counts are treated alike: if they do not all fit in the broadcast, they are all looked up with a join.
    """
    if settings.classes < 2:
        raise ValueError(
            "There must be at least two classes, as the end token has its own."
        )
    texts = docs.select(to_utf8_bytes().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    counts = materialise(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    lexicon = _build_lexicon(counts, settings)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)
    counts = _with_unlisted_units(counts, lexicon, settings)

    if lexicon.clustered > len(lexicon.words):
        overflow_counts = counts.filter(F.col("unit").isNotNull())
        overflow = KeyFilter(overflow_counts, ["word"])
        with cached(
            _extract_bigrams_and_candidates(texts, overflow, broadcast_lexicon)
        ) as extracted:
            neighbours = aggregate_neighbour_counts(
                _apply_bigram_corrections(extracted, overflow_counts, lexicon.units),
                lexicon.units,
            )
    else:
        bigrams = texts.mapInArrow(
            partial(_count_bigrams, lexicon=broadcast_lexicon), PACKED_BIGRAMS_SCHEMA
        )
        overflow = None
        neighbours = aggregate_neighbour_counts(bigrams, lexicon.units)
    assigned, transitions = fit_word_classes(
        neighbours, lexicon.units, settings.classes, settings.passes
    )

    rare_by_class = dict(
        counts.filter(F.col("count") < settings.min_count)
        .groupBy(_ending_class(assigned))
        .count()
        .collect()
    )
    class_words = np.array(
        [rare_by_class.get(class_id, 0) for class_id in range(settings.classes)]
    )
    class_words += np.bincount(assigned[1:-_ENDINGS], minlength=settings.classes)
    return ClassModel(
        counts,
        broadcast_lexicon,
        assigned,
        transitions,
        class_words,
        settings,
        overflow,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), two scores and `perplexity` per input row.

    `score` is the text's log10 probability under the model, and `base_score` is that under a smoothed unigram model.
    A null or empty text is scored as just the end token, and long texts are not truncated. Ids may be null or
    non-unique, duplicate rows get the same scores, other columns are ignored, and empty input gives empty output.
    """
    smoothing = model.settings.smoothing
    assigned = model.assigned
    log_steps = np.log10(model.step_weights())
    score_common = partial(
        _score_common_words,
        lexicon=model.lexicon,
        assigned=assigned,
        log_steps=log_steps,
        ends=model.texts,
        smoothing=smoothing,
    )
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, known long, log_steps double, log_counts double, {_UNLISTED_SCHEMA}"
    scored = docs.select("doc_id", to_utf8_bytes().alias("text")).mapInArrow(
        score_common, schema
    )
    scored = materialise(scored.withColumn("serial", F.monotonically_increasing_id()))

    # A shuffled hash join avoids sorting all tokens. Spark still uses sort-merge if a build-side partition is large.
    spark = docs.sparkSession
    with default_setting(spark, _HASH_JOIN_BYTES, spark.conf.get(_PARTITION_BYTES)):
        corrections = materialise(_compute_score_corrections(scored, model, log_steps))
    log_counts = F.col("log_counts") + F.coalesce("correction", F.lit(0.0))
    vocab_size = int(model.class_words.sum()) + (model.texts > 0)
    log_total = math.log10(model.tokens + smoothing * (vocab_size + 1))
    score = log_counts + F.col("log_steps") + F.coalesce("step_correction", F.lit(0.0))
    return scored.join(corrections, "serial", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _build_lexicon(counts: DataFrame, settings: ClassModelSettings) -> Lexicon:
    """Select the most frequent words using a threshold from the count histogram, avoiding a full vocabulary sort."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
    )
    frequencies, n_words = (column.to_numpy() for column in histogram.toArrow().columns)
    fits_broadcast = np.cumsum(n_words) <= settings.broadcast_words
    threshold = F.lit(
        int(frequencies[fits_broadcast][-1]) if fits_broadcast.any() else None
    )
    top_words = (
        counts.filter(F.col("count") >= threshold)
        .select(_word_key("word").alias("key"), "count")
        .toArrow()
    )
    top_words = top_words.sort_by([("count", "descending"), ("key", "ascending")])
    n_clustered = int(n_words[frequencies >= settings.min_count].sum())
    return Lexicon(
        top_words["key"].combine_chunks(), top_words["count"].to_numpy(), n_clustered
    )


def _with_unlisted_units(
    counts: DataFrame, lexicon: Lexicon, settings: ClassModelSettings
) -> DataFrame:
    """Add a `unit` column that continues the lexicon's ids for individually clustered words that did not fit in it."""
    with_null_unit = counts.withColumn("unit", F.lit(None).cast("int"))
    if lexicon.clustered <= len(lexicon.words):
        return with_null_unit
    is_overflow = F.col("count").between(settings.min_count, lexicon.least_count - 1)
    ordered = counts.filter(is_overflow).orderBy(F.desc("count"), _word_key("word"))
    ordered = materialise(ordered.withColumn("serial", F.monotonically_increasing_id()))
    index_in_partition = F.col("serial") % _ROW_IDS_PER_PARTITION
    ordered = ordered.withColumn("part", F.col("serial") - index_in_partition)
    partition_sizes = ordered.groupBy("part").count().toArrow().sort_by("part")
    first_units = (
        1
        + len(lexicon.words)
        + sizes_to_offsets(partition_sizes["count"].to_numpy())[:-1]
    )
    offsets = F.broadcast(
        counts.sparkSession.createDataFrame(
            pa.table({"part": partition_sizes["part"], "first": first_units})
        )
    )
    unit = (F.col("first") + index_in_partition).cast("int").alias("unit")
    return with_null_unit.filter(~is_overflow).unionByName(
        ordered.join(offsets, "part").select("word", "count", unit)
    )


def _join_unlisted(tokens: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner-join unlisted tokens to `counts`, salting against skew since unlisted words can still be very frequent."""
    return salted_join(tokens, counts, ["word"], "inner", counts=counts)


def _token_struct() -> Column:
    return F.struct(*_CONTEXT_FIELDS, "unit")


def _ending_class(assigned: np.ndarray) -> Column:
    """Return the class of the suffix bucket that `word` falls into."""
    ending_classes = assigned[-_ENDINGS:]

    @F.arrow_udf("int")
    def ending_class(words: pa.Array) -> pa.Array:
        return pa.array(ending_classes[_ending_buckets(words)], pa.int32())

    return ending_class("word")


def _compute_score_corrections(
    scored: DataFrame, model: ClassModel, log_steps: np.ndarray
) -> DataFrame:
    """Compute per-text corrections for `unlisted` tokens that were scored as unknown but were seen in training.

    Scores depend only on each unit's class, so class ids are used in place of unit ids throughout.
    """
    assigned = model.assigned
    overflow = model.overflow
    counts = model.counts.filter(F.col("count") < model.lexicon.value.least_count)
    log_count = F.log10(F.col("count") / model.settings.smoothing + 1)
    count_aggs = [
        F.count("*").alias("also_known"),
        F.sum(log_count).alias("correction"),
    ]
    words = scored.select("serial", F.explode("unlisted.word").alias("word"))
    if overflow is None:
        return (
            _join_unlisted(words, counts)
            .groupBy("serial")
            .agg(*count_aggs)
            .withColumn("step_correction", F.lit(0.0))
        )

    @F.arrow_udf("int")
    def unit_to_class(units: pa.Array) -> pa.Array:
        return pa.array(assigned).take(units).cast(pa.int32())

    @F.arrow_udf("double")
    def sum_transition_deltas(moved: pa.Array) -> pa.Array:
        row_indices, (left_ids, right_ids, signs) = _changed_pairs(moved)
        return pa.array(
            np.bincount(
                row_indices, signs * log_steps[left_ids, right_ids], len(moved)
            ),
            pa.float64(),
        )

    # Most unlisted words are rare and keep their suffix unit, so join them separately to fetch only their counts.
    rare_tokens = _join_unlisted(
        overflow.others(words), overflow.others(counts)
    ).select("serial", "count")
    # The suffix depends only on the word, so derive its class on the counts side instead of shuffling it per token.
    tokens = overflow.candidates(scored.select("serial", F.inline("unlisted"))).drop(
        "ending"
    )
    class_columns = {"unit": unit_to_class("unit"), "ending": _ending_class(assigned)}
    matched_tokens = _with_isolated_token_deltas(
        _join_unlisted(tokens, overflow.candidates(counts).withColumns(class_columns)),
        log_steps,
    )

    # `collect_list` is much slower than `sum`, so pre-aggregate all but the reassigned tokens that may be adjacent.
    adjacent = F.when(
        F.col("unit").isNotNull() & (F.col("place") != _ISOLATED), _token_struct()
    ).alias("adjacent")
    by_text = union_all(
        [rare_tokens, matched_tokens.select("serial", "count", "step", adjacent)]
    ).repartition("serial")
    partial_sums = by_text.groupBy("serial", "adjacent").agg(
        *count_aggs, F.sum("step").alias("steps")
    )
    total_aggs = [
        F.sum(name).alias(name) for name in ("also_known", "correction", "steps")
    ]
    per_text = partial_sums.groupBy("serial").agg(
        *total_aggs, F.sort_array(F.collect_list("adjacent")).alias("moved")
    )
    return per_text.withColumn(
        "step_correction", F.col("steps") + sum_transition_deltas("moved")
    ).drop("steps", "moved")


def _with_isolated_token_deltas(tokens: DataFrame, log_steps: np.ndarray) -> DataFrame:
    """Add `step`: the change in log transition weights from reassigning an isolated token, or zero for other tokens."""
    weights = pa.table(
        {"cell": np.arange(log_steps.size), "log_step": log_steps.ravel()}
    )
    weights = F.broadcast(tokens.sparkSession.createDataFrame(weights))
    tokens = tokens.withColumn("step", F.lit(0.0))
    for left, right, sign in _BIGRAM_DELTAS:
        row_offset = F.when(
            F.col("unit").isNotNull() & (F.col("place") == _ISOLATED),
            F.col(left) * len(log_steps),
        )
        joined = tokens.join(
            weights, row_offset + F.col(right) == F.col("cell"), "left"
        )
        delta = F.col("step") + sign * F.coalesce("log_step", F.lit(0.0))
        tokens = joined.withColumn("step", delta).drop("cell", "log_step")
    return tokens


def _changed_pairs(moved: pa.Array) -> tuple[np.ndarray, BigramCounts]:
    """Return the row indices and bigram deltas from reassigning each row's tokens to their units, left to right."""
    tokens = {
        name: moved.flatten().field(name).to_numpy()
        for name in (*_CONTEXT_FIELDS, "unit")
    }
    row_indices = np.repeat(np.arange(len(moved)), moved.value_lengths().to_numpy())
    is_adjacent = (np.roll(row_indices, 1) == row_indices) & (
        np.roll(tokens["place"], 1) == tokens["place"] - 1
    )
    tokens["before"] = np.where(
        is_adjacent, np.roll(tokens["unit"], 1), tokens["before"]
    )
    *sides, signs = zip(*_BIGRAM_DELTAS)
    left_ids, right_ids = (
        np.concatenate([tokens[name] for name in side]) for side in sides
    )
    return np.tile(row_indices, len(signs)), (
        left_ids,
        right_ids,
        np.repeat(signs, len(row_indices)),
    )


def _extract_bigrams_and_candidates(
    texts: DataFrame, overflow: KeyFilter, lexicon: Broadcast
) -> DataFrame:
    """Return rows of packed bigrams (`pairs`), plus one row per token whose `word` is a candidate for reassignment.

    Both come from a single pass over the texts, because that pass is the most expensive step.
    """
    extracted = texts.mapInArrow(
        partial(_count_bigrams_with_unlisted, lexicon=lexicon),
        f"{PACKED_BIGRAMS_SCHEMA}, {_UNLISTED_SCHEMA}",
    )
    extracted = extracted.withColumn("serial", F.monotonically_increasing_id()).select(
        "*", F.inline_outer("unlisted")
    )
    flagged = overflow.mark(extracted.drop("unlisted"), "may_move")
    return flagged.filter(F.col("pairs").isNotNull() | F.col("may_move")).drop(
        "may_move"
    )


def _apply_bigram_corrections(
    extracted: DataFrame, counts: DataFrame, n_units: int
) -> DataFrame:
    """Union the extracted bigrams with deltas that reassign the words in `counts` from suffix units to their own."""

    def pack_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_and_pack_bigrams(
            (_changed_pairs(batch["moved"])[1] for batch in batches), n_units
        )

    tokens = extracted.filter(F.col("word").isNotNull()).select(
        "serial", "word", *_CONTEXT_FIELDS
    )
    is_isolated = F.col("place") == _ISOLATED
    isolated = _join_unlisted(
        tokens.filter(is_isolated).drop("serial", "place"), counts
    ).withColumn("place", F.lit(_ISOLATED))
    moved = F.sort_array(F.collect_list(_token_struct())).alias("moved")
    per_text = (
        _join_unlisted(tokens.filter(~is_isolated), counts).groupBy("serial").agg(moved)
    )
    corrections = (
        per_text.select("moved")
        .union(isolated.select(F.array(_token_struct())))
        .mapInArrow(pack_deltas, PACKED_BIGRAMS_SCHEMA)
    )
    return (
        extracted.filter(F.col("pairs").isNotNull())
        .select(corrections.columns)
        .union(corrections)
    )


def _word_key(word: str) -> Column:
    """Return a word's lookup key: the word itself or, for a long word, a space followed by its SHA-256 digest.

    Words never contain spaces, so a digest key cannot collide with a word.
    """
    digest = F.concat(F.lit(b" "), F.unhex(F.sha2(word, 256)))
    return F.when(F.length(word) > _MAX_BROADCAST_WORD_BYTES, digest).otherwise(
        F.col(word)
    )


def _word_keys(words: pa.Array) -> pa.Array:
    """Return the lookup key of each word. This is the Arrow equivalent of `_word_key`."""
    words = words.cast(pa.binary())
    is_long = pc.greater(pc.binary_length(words), _MAX_BROADCAST_WORD_BYTES)
    digests = [
        b" " + sha256(word).digest() for word in words.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(words, is_long, pa.array(digests, pa.binary()))
        if digests
        else words
    )


def _ending_buckets(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    packed_suffixes = sum(
        data[np.maximum(offsets[1:] - 1 - byte_index, offsets[:-1])].astype(np.int32)
        << 8 * byte_index
        for byte_index in range(_ENDING_BYTES)
    )
    return packed_suffixes % _ENDINGS


def _tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenisedTexts]:
    return (
        split_words(batch["text"][chunk])
        for batch in batches
        for chunk in iter_text_slices(batch["text"])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _tokenise_batches(batches):
        yield pa.record_batch(
            {
                "word": words.distinct.cast(pa.binary()),
                "count": np.bincount(words.codes),
            }
        )


def _expand_to_tokens(
    words: TokenisedTexts, values: np.ndarray, end: float
) -> np.ndarray:
    """Expand one value per distinct word to one per token, in text order, inserting `end` after each text."""
    return np.insert(values.take(words.codes), words.offsets[1:], end)


def _extract_bigrams(words: TokenisedTexts, units: np.ndarray) -> BigramCounts:
    """Return a slice's unit bigrams, wrapping around so that its first text also follows an end token."""
    token_units = _expand_to_tokens(words, units, END_ID)
    return token_units, np.roll(token_units, -1), np.ones_like(token_units)


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast
) -> Iterator[pa.RecordBatch]:
    bigrams = (
        _extract_bigrams(words, lexicon.value.look_up(words.distinct)[0])
        for words in _tokenise_batches(batches)
    )
    return count_and_pack_bigrams(bigrams, lexicon.value.units)


def _count_bigrams_with_unlisted(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of `_count_bigrams` plus one row of `unlisted` tokens per text, null-padded to a common schema."""
    pending_tables = []

    def process_slice(words: TokenisedTexts) -> BigramCounts:
        units, counts = lexicon.value.look_up(words.distinct)
        pending_tables.append(
            pa.table({"unlisted": _find_unlisted_tokens(words, units, counts)})
        )
        return _extract_bigrams(words, units)

    for packed in count_and_pack_bigrams(
        map(process_slice, _tokenise_batches(batches)), lexicon.value.units
    ):
        yield from pa.concat_tables(
            [pa.table(packed), *pending_tables], promote_options="default"
        ).to_batches()
        pending_tables.clear()


def _find_unlisted_tokens(
    words: TokenisedTexts, units: np.ndarray, counts: np.ndarray
) -> pa.Array:
    """Return each text's unlisted tokens, with the units the lexicon assigned to them and to their neighbours."""
    token_indices = np.flatnonzero((counts == 0).take(words.codes))
    token_units = _expand_to_tokens(words, units, END_ID)
    offsets = token_indices.searchsorted(words.offsets)
    row_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    has_gap = np.diff(token_indices + row_indices, prepend=-2, append=-2) != 1
    positions = np.where(
        has_gap[:-1] & has_gap[1:],
        _ISOLATED,
        token_indices - words.offsets[row_indices],
    )
    context = [
        positions,
        *(token_units[token_indices + row_indices + shift] for shift in (-1, 0, 1)),
    ]
    fields = [
        words.distinct.take(words.codes[token_indices]).cast(pa.binary()),
        *(pa.array(values, pa.int32()) for values in context),
    ]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["word", *_CONTEXT_FIELDS])
    )


def _score_common_words(
    batches: Iterator[pa.RecordBatch],
    lexicon: Broadcast,
    assigned: np.ndarray,
    log_steps: np.ndarray,
    ends: int,
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_text_slices(batch["text"])
    ):
        words = split_words(rows["text"])
        units, counts = lexicon.value.look_up(words.distinct)
        word_classes = assigned[units].astype(np.int32)
        classes = _expand_to_tokens(words, word_classes, END_ID)
        unlisted = _find_unlisted_tokens(words, word_classes, counts)
        log_counts = _expand_to_tokens(
            words, np.log10(counts + smoothing), np.log10(ends + smoothing)
        )
        starts = words.offsets[:-1] + np.arange(len(rows))
        sizes = np.diff(words.offsets)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": sizes + 1,
                "known": sizes - unlisted.value_lengths().to_numpy() + (ends > 0),
                "log_steps": np.add.reduceat(
                    log_steps.take(np.roll(classes, 1) * len(log_steps) + classes),
                    starts,
                ),
                "log_counts": np.add.reduceat(log_counts, starts),
                "unlisted": unlisted,
            }
        )
