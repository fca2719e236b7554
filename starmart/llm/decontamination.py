"""Detect benchmark contamination in documents using size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct word shingles that occur in the document.
Jaccard similarity between a short item and a long document is near zero regardless of containment, so only the
items are sketched, using their smallest shingle hashes. Each of those hashes occurs in a document with
probability equal to the containment (Broder, 1997).

Items are partitioned by size, and each partition's signature length is set by its largest items. Signatures are
longer than the number of shingles a match may be missing, so there are no false negatives. Candidates are then
verified by exact shingle comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starmart.llm.batches import (
    Batches,
    apply_text_udf,
    map_batches,
    split_text_batches,
)
from starmart.llm.bloom import BloomFilter
from starmart.llm.corpus import (
    broadcast_if_small,
    read_table,
    text_digest,
    text_or_empty,
)
from starmart.llm.ragged import lengths_to_offsets
from starmart.llm.words import LETTERS_AND_DIGITS, normalize_characters, extract_words
from starmart.operators.lookups import join_aggregate
from starmart.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# A hash is common if it appears in more than this many item signatures.
_COMMON_HASH_THRESHOLD = 8
# Approximate upper bound on the number of items verified against one text at a time.
_ITEMS_PER_ROW = 5_000
# Tolerance for floating-point error when multiplying a fraction by a count.
_TOLERANCE = 1e-9

_MATCH_SCHEMA = pa.schema(
    {"digest": pa.binary(), "item": pa.binary(), "containment": pa.float64()}
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each matching pair of document and benchmark rows.

    ``benchmark`` must have ``item_id`` and ``text``. Words are case-insensitive runs of letters and digits. A text
    with fewer than ``shingle_words`` words is a single shingle, so a very short item only matches a document with
    no other words. Null texts and texts without words never match. Null and duplicate ids are passed through.
    """
    matches = _match_texts(docs, benchmark, shingle_words, min_containment)
    items = benchmark.select("item_id", text_digest().alias("item"))
    return (
        docs.select("doc_id", text_digest().alias("digest"))
        .join(broadcast_if_small(matches), "digest")
        .join(items, "item")
        .select("doc_id", "item_id", "containment")
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and match metrics, matching as in ``find_leaks``.

    ``n_items`` is the number of distinct item texts matched, and ``containment`` is their maximum, or 0 if none.
    An empty benchmark flags nothing, and empty ``docs`` gives an empty result.
    """
    match_stats = materialize(
        _match_texts(docs, benchmark, shingle_words, min_containment)
        .groupBy("digest")
        .agg(count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    return (
        docs.select("doc_id", text_digest().alias("digest"))
        .join(broadcast_if_small(match_stats), "digest", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "containment",
        )
        .fillna(0, ["n_items", "containment"])
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` would match, preserving all columns."""
    matches = _match_texts(docs, benchmark, shingle_words, min_containment).select(
        "digest"
    )
    keyed_docs = docs.select(text_digest().alias("digest"), struct("*").alias("row"))
    return keyed_docs.join(broadcast_if_small(matches), "digest", "left_anti").select(
        "row.*"
    )


def sketch_items(
    benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Compute the ``item`` digest, ``size_limit``, MinHash ``signature`` and ``min_hits`` per distinct item text.

    The size limit is a power of two that identifies the item's partition. A document containing the item matches
    at least ``min_hits`` signature hashes, even if all of its missing shingles are in the signature.
    """

    def max_missing(shingle_count: Column) -> Column:
        return shingle_count - greatest(
            ceil(shingle_count * min_containment - _TOLERANCE), lit(1)
        )

    hashes = sort_array(
        array_distinct(
            apply_text_udf(partial(_hash_shingles, shingle_words, None), "array<long>")
        )
    )
    n_shingles = size("hashes")
    return (
        benchmark.select(text_or_empty().alias("text"))
        .distinct()
        .select(text_digest().alias("item"), "text", hashes.alias("hashes"))
        .withColumn(
            "size_limit",
            F.pow(2, ceil(log2(greatest(n_shingles, lit(1))))).cast("long"),
        )
        .withColumn(
            "signature",
            F.slice("hashes", 1, (2 * max_missing(col("size_limit")) + 2).cast("int")),
        )
        .withColumn("min_hits", size("signature") - max_missing(n_shingles))
        .drop("hashes")
    )


def index_signatures(sketches: DataFrame) -> DataFrame:
    """Build an inverted index with one row per ``item`` and ``hash``, plus the item's adjusted ``min_hits``.

    A hash shared by many items (e.g. from a question template) would make them all candidates for any text with
    that phrase. Such hashes are dropped and assumed to match, as long as at least one real hit is still required.
    """
    entries = sketches.select("item", "min_hits", explode("signature").alias("hash"))
    item_window = Window.partitionBy("item")
    frequency_rank = row_number().over(item_window.orderBy(desc("count"), "hash"))
    return (
        join_aggregate(entries, entries.groupBy("hash").count(), ["hash"])
        .withColumn(
            "granted",
            (col("count") > _COMMON_HASH_THRESHOLD)
            & (frequency_rank < col("min_hits")),
        )
        .withColumn("min_hits", col("min_hits") - count_if("granted").over(item_window))
        .filter("not granted")
        .select("item", "hash", "min_hits")
    )


def _match_texts(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return the verified ``containment`` for each matching pair of document ``digest`` and benchmark ``item``.

    Scans the corpus once. Only texts that hit a signature hash are shuffled, after map-side deduplication.
    """
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "A shingle needs a word, and the containment must lie in (0, 1]"
        )
    items = materialize(sketch_items(benchmark, shingle_words, min_containment))
    index = materialize(index_signatures(items))

    probe = partial(_probe_signatures, shingle_words, BloomFilter.of(index))
    probed = map_batches(
        docs.select(text_or_empty().alias("text")),
        probe,
        "text string, hashes array<long>",
    )
    candidate_texts = materialize(probed.distinct().withColumn("digest", text_digest()))

    rows_per_text = items.count() // _ITEMS_PER_ROW + 1
    candidates = (
        candidate_texts.select(
            "digest", explode(array_distinct("hashes")).alias("hash")
        )
        .join(index, "hash")
        .groupBy("digest", "item", "min_hits")
        .count()
        .filter(col("count") >= col("min_hits"))
        .join(items.select("item", "text"), "item")
        .groupBy("digest", pmod(xxhash64("item"), lit(rows_per_text)))
        .agg(collect_list(struct("item", "text")).alias("items"))
        .join(candidate_texts, "digest")
        .select("digest", "text", "items")
    )
    verify = partial(_verify_candidates, shingle_words, min_containment)
    return materialize(map_batches(candidates, verify, _MATCH_SCHEMA))


def _hash_shingles(
    shingle_words: int, wanted: BloomFilter | None, texts: pa.Array
) -> pa.Array:
    hashes, counts = extract_words(texts, LETTERS_AND_DIGITS).shingle_hashes(
        shingle_words
    )
    indices = wanted.find(hashes) if wanted else np.arange(len(hashes))
    return pa.ListArray.from_arrays(
        np.searchsorted(indices, lengths_to_offsets(counts)).astype(np.int32),
        hashes[indices],
    )


def _probe_signatures(
    shingle_words: int, signatures: BloomFilter, batches: Batches
) -> Batches:
    for docs in split_text_batches(batches):
        hits = _hash_shingles(shingle_words, signatures, docs["text"])
        yield docs.append_column("hashes", hits).filter(
            hits.value_lengths().to_numpy() > 0
        )


def _extract_shingles(text: str, shingle_words: int) -> set[tuple[str, ...]]:
    words = normalize_characters(text, LETTERS_AND_DIGITS).split()
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words)))))
    )


def _verify_candidates(
    shingle_words: int, min_containment: float, batches: Batches
) -> Batches:
    for batch in batches:
        matches = []
        for digest, text, items in zip(*batch.columns):
            doc_shingles = _extract_shingles(text.as_py(), shingle_words)
            for item in items.as_py():
                item_shingles = _extract_shingles(item["text"], shingle_words)
                if (overlap := len(item_shingles & doc_shingles)) >= max(
                    len(item_shingles) * min_containment - _TOLERANCE, 1
                ):
                    matches.append(
                        {
                            **item,
                            "digest": digest.as_py(),
                            "containment": overlap / len(item_shingles),
                        }
                    )
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag whether each document contains an item from the corpus's benchmark table."""
    return flag_contaminated(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
