"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and covering LSH (Pagh, 2016).

Fingerprints are bucketed by their masked value under each of a family of bit masks. The family guarantees that two
fingerprints within the maximum Hamming distance collide under at least one mask, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from starmart.llm.batches import Batches, apply_text_udf, map_batches
from starmart.llm.corpus import broadcast_if_small, read_table, text_digest
from starmart.operators.components import connected_components
from starmart.operators.rows import union_by_name
from starmart.operators.skew import repartition_for_fanout
from starmart.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Buckets with more distinct fingerprints than this are split into blocks of about this size and compared pairwise.
BLOCK_SIZE = 1_000

_FINGERPRINT_BITS = 64
_SEED = 42
# Each additional bit of Hamming distance doubles the number of masks.
_MAX_SUPPORTED_DISTANCE = 8
_BUCKET_KEY = ["mask", "key"]


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text``: the bits set in more than half the XXH64 hashes of its word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles are weighted by frequency. A text
    shorter than ``shingle_words`` is a single shingle, and a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    return apply_text_udf(partial(_fingerprint_batch, shingle_words), "long")


def build_covering_masks(max_distance: int, family: int = 0) -> list[int]:
    """Build masks such that, for any ``max_distance`` bit positions, at least one mask is zero at all of them.

    Each position and each mask is assigned a non-zero binary vector of length ``max_distance + 1``. A mask's bit is
    set where the dot product of the two is odd. ``max_distance`` vectors cannot span the space, so some mask's vector
    is orthogonal to all of them. ``family`` seeds the random assignment of vectors to positions.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The distance must lie between 0 and {_MAX_SUPPORTED_DISTANCE} bits"
        )
    rng = np.random.default_rng(family)
    vectors = np.arange(1, 2 ** (max_distance + 1))
    position_vectors = rng.permutation(
        np.resize(rng.permutation(vectors), _FINGERPRINT_BITS)
    )
    mask_bits = np.bitwise_count(vectors[:, None] & position_vectors) & 1
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build a sparse edge list with the same connected components as all pairs within ``max_distance``.

    The input holds distinct ``fingerprint`` values. A bucket with more blocks than there are masks is cheaper to
    re-bucket by ORing its mask with those of another family. This adds no false negatives and avoids work that is
    quadratic in the bucket size.
    """
    pending = fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    edge_dfs = []
    while True:
        masks = [
            col("mask").bitwiseOR(mask)
            for mask in build_covering_masks(max_distance, family=len(edge_dfs))
        ]
        entries = pending.select(
            "fingerprint", explode(array_distinct(array(*masks))).alias("mask")
        )
        entries = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count().filter(col("count") > 1)
        buckets = materialize(
            bucket_sizes.select(
                *_BUCKET_KEY, ceil(col("count") / block_size).alias("blocks")
            )
        )

        is_oversized = col("blocks") > len(masks)
        block_pairs = _build_block_pairs(
            entries.join(broadcast_if_small(buckets.filter(~is_oversized)), _BUCKET_KEY)
        )
        edge_dfs.append(
            map_batches(
                block_pairs,
                partial(_find_block_pair_edges, max_distance),
                "first long, second long",
            )
        )
        if buckets.filter(is_oversized).isEmpty():
            return union_by_name(*edge_dfs)
        pending = materialize(
            entries.join(buckets.filter(is_oversized), _BUCKET_KEY, "left_semi")
        )


def _build_block_pairs(entries: DataFrame) -> DataFrame:
    """Return the ``members`` of each pair of blocks in a bucket, or of the whole bucket if it has only one block."""
    own_block = pmod(xxhash64("fingerprint"), col("blocks"))
    other_block = col("other")
    replicated = (
        entries.withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .filter((own_block != other_block) | (col("blocks") == 1))
        .withColumns(
            {
                "low": least(own_block, other_block),
                "high": greatest(own_block, other_block),
            }
        )
    )
    # Without an explicit repartition, all of a bucket's block pairs would stay in the task that joined it.
    pair_key = [*_BUCKET_KEY, "low", "high"]
    return (
        repartition_for_fanout(replicated, *pair_key)
        .groupBy(*pair_key)
        .agg(collect_list("fingerprint").alias("members"))
        .select("members")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hexadecimal ``fingerprint``, ``component_id`` and ``component_size``.

    Rows whose fingerprints differ in at most ``max_distance`` bits are linked into connected components. A
    component's id is its smallest ``doc_id``, or null if all are null. Texts without words are linked like any
    others. Duplicate rows are preserved, and empty input returns an empty result.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash_fingerprint(shingle_words).alias("fingerprint"))
    )
    components = _find_duplicate_components(
        fingerprints.withColumnRenamed("doc_id", "name"), max_distance
    )
    return fingerprints.join(components, "fingerprint", "left").select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        coalesce("first_name", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per component of ``group_near_duplicates``, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a digest of the text, and
    arbitrarily if the digests are equal too.
    """
    row_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", text_digest().alias("digest")
    )
    fingerprints = materialize(
        docs.select(
            row_key.alias("name"),
            simhash_fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    duplicate_keys = materialize(
        fingerprints.join(
            _find_duplicate_components(fingerprints, max_distance), "fingerprint"
        )
        .groupBy("name", (col("name") == col("first_name")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    keyed_docs = docs.select(row_key.alias("name"), struct("*").alias("row"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select("name")), "name", "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        deduplicated = union_by_name(
            deduplicated,
            keyed_docs.join(
                broadcast_if_small(tied_keys), "name", "left_semi"
            ).dropDuplicates(["name"]),
        )
    return deduplicated.select("row.*")


def _find_duplicate_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``fingerprint`` in a multi-row component, with the component's minimum ``name`` and row count."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("name").alias("name"), count("*").alias("size")
        )
    )
    labels = connected_components(
        build_similarity_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = materialize(
        nodes.join(labels, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("size") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("name").alias("first_name"), F.sum("size").alias("size")
    )
    return materialize(
        members.select("fingerprint", "component").join(
            materialize(component_stats), "component"
        )
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return pa.array(
        [_fingerprint_text(text, shingle_words) for text in encoded], pa.int64()
    )


def _fingerprint_text(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _find_block_pair_edges(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        edges = {
            edge
            for members in batch["members"]
            for edge in _find_star_edges(members.values.to_numpy(), max_distance)
        }
        src, dst = np.array(list(edges), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"first": src, "second": dst})


def _find_star_edges(
    members: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Find components by breadth-first search and yield edges from each one's smallest fingerprint to the rest."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        root = int(unvisited[0])
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            distances = np.bitwise_count(
                (unvisited[:, None] ^ frontier).view(np.uint64)
            )
            is_adjacent = distances.min(axis=1) <= max_distance
            frontier = unvisited[is_adjacent]
            unvisited = unvisited[~is_adjacent]
            yield from zip(repeat(root), frontier.tolist())


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the fingerprint and near-duplicate group of each document in the corpus."""
    return group_near_duplicates(read_table(spark, corpus_dir, "documents"))
