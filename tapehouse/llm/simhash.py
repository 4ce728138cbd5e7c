"""Near-duplicate detection using SimHash, with candidates pruned by the pigeonring principle (Qin and Xiao, 2018).

A fingerprint is treated as a ring of eight segments. If two fingerprints are within Hamming distance `d`, there is a
starting segment from which every chain of `n` consecutive segments differs in at most `n * d / 8` bits. These distance
budgets force some segments to match exactly, and those segments form the bucket keys. Pairs within a bucket are checked
against the budgets of the longer chains before their full Hamming distance is computed.

Large groups of near duplicates produce oversized buckets. These are split recursively on the bits that vary among their
members, so the work grows linearly rather than quadratically with group size. No pair within the distance is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapehouse.functions.binding import let
from tapehouse.llm.batches import batched_udf, rebatch_by_group
from tapehouse.llm.corpus import row_key, materialise, to_utf8_bytes
from tapehouse.operators.graphs import connected_components
from tapehouse.operators.joins import salted_join, union_all
from tapehouse.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 1_024

_SEED = 42
_SEGMENTS = 8
_KEY_SEGMENTS = 4
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_KEY = ["bits", "table", "mask"]


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a signed long. Each bit is a strict majority vote over the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. Text with fewer than `shingle_words` words forms a single
    shingle. Null text and text with no words have fingerprint zero.
    """
    return batched_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), "long"
    )(to_utf8_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` (the minimum ID in its connected component) for each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Null and empty texts share
    fingerprint zero, and long texts are not truncated. Rows with null or duplicate IDs are matched by text as usual;
    `component_id` is null only if no member has an ID. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_join(members.drop("key"), component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_clusters(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the groups from `find_near_duplicate_groups` with one row per distinct row `key`.

    `key` is a safe join key even when IDs are null or duplicated. `cluster` is the `component_id` as a string or, if no
    member has an ID, `#` followed by one of the group's fingerprints.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    cluster_id = F.coalesce(
        F.min("doc_id").cast("string"), F.concat(F.lit("#"), F.hex("root"))
    )
    clusters = members.groupBy("root").agg(cluster_id.alias("cluster"))
    return salted_join(
        members.select("key", "root").distinct(), clusters, ["root"]
    ).select("key", "cluster")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, preserving all columns regardless of name.

    The row with the minimum ID is kept, with nulls last. Ties, such as duplicate rows, are broken by a content hash.
    """
    sort_key = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(F.min(sort_key)["key"].alias("key"))
    )
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    metadata_hash = F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    # Spark also applies the rank limit before the shuffle, so heavily duplicated rows do not cause partition skew.
    ranked = rows.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy(metadata_hash))
    )
    return (
        ranked.filter(F.col("copy") == 1)
        .join(canonical_keys, "key", "semi")
        .select("row.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) between `fingerprint` values that preserve the near-duplicate graph's components.

    Each task searches buckets from `iter_bounded_buckets` and emits a spanning forest instead of every matching pair.
    """
    scheme = PigeonringScheme(max_distance)

    def build_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, bounds in rebatch_by_group(batches, _BUCKET_KEY):
            pairs = scheme.near_pairs(
                rows["fingerprint"].to_numpy(), rows["table"].to_numpy(), bounds
            )
            yield pa.record_batch(_build_spanning_forest(pairs), names=["a", "b"])

    return union_all(
        level.repartition(*_BUCKET_KEY)
        .sortWithinPartitions(*_BUCKET_KEY)
        .mapInArrow(build_bucket_edges, "a long, b long")
        for level in iter_bounded_buckets(fingerprints, scheme, bucket_size)
    )


def iter_bounded_buckets(
    fingerprints: DataFrame, scheme: PigeonringScheme, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield distinct fingerprints level by level, bucketed by `table`, `mask` and `bits` (the masked fingerprint).

    Buckets larger than `bucket_size` are split at the next level. A chain's varying bits are divided into `budget + 1`
    parts, so any pair within budget matches exactly on at least one part. Each part is then used as a bucket key.
    A bucket with too few varying bits to split has at most `2 ** max_distance` members and is left as is.
    """
    max_bucket_size = max(bucket_size, 2**scheme.max_distance)
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    table_masks = F.posexplode(_long_array_literal(scheme.key_masks)).alias(
        "table", "mask"
    )
    masked = (
        fingerprints.select("fingerprint").distinct().select("fingerprint", table_masks)
    )
    while True:
        keyed = masked.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_stats = keyed.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("count"), varying_bits.alias("varying")
        )
        oversized = materialize(bucket_stats.filter(F.col("count") > max_bucket_size))
        if oversized.isEmpty():
            yield keyed
            return
        splits = oversized.select(
            *_BUCKET_KEY,
            _sub_bucket_masks(scheme, F.col("table"), F.col("varying")).alias("finer"),
        )
        with_splits = materialise(
            salted_join(keyed, splits, _BUCKET_KEY, counts=oversized)
        )
        yield with_splits.filter(F.col("finer").isNull()).drop("finer")
        masked = with_splits.select(
            "fingerprint", "table", F.explode("finer").alias("mask")
        ).distinct()


class PigeonringScheme:
    """Bucket key masks and chain budgets for a given maximum Hamming distance.

    There is one *table* per chain start and per mismatch pattern that the budgets allow in its leading segments.
    """

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance < _SEGMENTS:
            raise ValueError(f"max_distance must be between 0 and {_SEGMENTS - 1}.")
        self.max_distance = max_distance
        self.budgets = [
            length * max_distance // _SEGMENTS for length in range(_SEGMENTS + 1)
        ]
        num_matching = min(_KEY_SEGMENTS, _SEGMENTS - max_distance)
        prefix_length = next(
            length
            for length, budget in enumerate(self.budgets)
            if length - budget == num_matching
        )
        patterns = [
            set(range(prefix_length)) - set(mismatches)
            for mismatches in combinations(
                range(prefix_length), prefix_length - num_matching
            )
            if all(
                num_mismatches <= self.budgets[offset + 1]
                for num_mismatches, offset in enumerate(mismatches, start=1)
            )
        ]
        tables = [
            (start, pattern) for start in range(_SEGMENTS) for pattern in patterns
        ]
        self.key_masks = np.array(
            [_segment_mask(start, pattern) for start, pattern in tables], np.uint64
        )
        self.chain_masks = {
            length: np.array(
                [_segment_mask(start, range(length)) for start, _ in tables], np.uint64
            )
            for length in range(prefix_length, _SEGMENTS)
        }

    def viable(self, diff_bits: np.ndarray, table_ids: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chains are all within budget. `diff_bits` holds the XOR of each pair."""
        candidates = np.arange(len(diff_bits))
        for length, masks in self.chain_masks.items():
            candidates = candidates[
                np.bitwise_count(diff_bits[candidates] & masks[table_ids[candidates]])
                <= self.budgets[length]
            ]
        return candidates

    def near_pairs(
        self, fingerprints: np.ndarray, table_ids: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return a (2, n) array of same-bucket fingerprint pairs within `max_distance`. `bounds` delimits buckets."""
        bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
        rows = np.arange(len(fingerprints))
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(1, np.diff(bounds).max()):
            rows = rows[rows + offset < bucket_ends[rows]]
            diff_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            candidates = self.viable(diff_bits, table_ids[rows])
            matches = rows[
                candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]
            ]
            pairs.append(fingerprints[np.array([matches, matches + offset])])
        return np.concatenate(pairs, axis=1)


def _segment_mask(start: int, offsets: set[int] | range) -> int:
    return sum(0xFF << 8 * ((start + offset) % _SEGMENTS) for offset in offsets)


def _long_array_literal(values: np.ndarray) -> Column:
    return F.lit(values.view(np.int64).tolist()).cast("array<long>")


def _sub_bucket_masks(
    scheme: PigeonringScheme, table_id: Column, varying_bits: Column
) -> Column:
    """Select the chain with the largest parts and return one mask per part, covering it and all constant bits."""

    def score_chain(length: int, chain: Column) -> Column:
        num_parts = F.lit(scheme.budgets[length] + 1)
        return F.struct(
            -F.floor(F.bit_count(chain) / num_parts),
            num_parts.alias("parts"),
            chain.alias("chain"),
        )

    def build_masks(best: Column) -> Column:
        bits = F.filter(
            _long_array_literal(1 << np.arange(64, dtype=np.uint64)),
            lambda bit: best["chain"].bitwiseAND(bit) != 0,
        )

        def build_part_mask(part: Column) -> Column:
            part_bits = F.filter(bits, lambda _, index: index % best["parts"] == part)
            return F.aggregate(
                part_bits,
                F.bitwise_not(varying_bits),
                lambda acc, bit: acc.bitwiseOR(bit),
            )

        return F.transform(F.sequence(F.lit(0), best["parts"] - 1), build_part_mask)

    scored_chains = [
        score_chain(
            length, varying_bits.bitwiseAND(_long_array_literal(masks)[table_id])
        )
        for length, masks in scheme.chain_masks.items()
    ]
    return let(
        F.array_min(F.array(*scored_chains, score_chain(_SEGMENTS, varying_bits))),
        build_masks,
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `doc_id` and `fingerprint`, and the `root` fingerprint of its connected component."""
    fingerprints = docs.select(
        row_key().alias("key"),
        "doc_id",
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints)
    roots = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = salted_join(fingerprints, roots, ["fingerprint"])
    return materialize(with_roots.withColumn("root", F.coalesce("root", "fingerprint")))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)),
        "<u8",
        len(words) - shingle_size + 1,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _build_spanning_forest(pairs: np.ndarray) -> list[np.ndarray]:
    """Reduce the pairs to one edge from each non-root node to the minimum node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = roots != np.arange(len(nodes))
    return [nodes[has_parent], nodes[roots[has_parent]]]
