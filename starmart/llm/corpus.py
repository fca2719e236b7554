"""Read corpus tables and sample documents for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    sha1,
    unhex,
    xxhash64,
)

from starmart.session import BROADCAST_ROWS

# Default maximum number of labelled documents used to train a classifier.
MAX_EXAMPLES = 50_000

_SAMPLING_BUCKETS = 1 << 40


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_digest() -> Column:
    """Return the 20-byte SHA-1 digest of ``text``, for use as a join key."""
    return unhex(sha1(text_or_empty()))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_label_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifiers."""
    return in_fold(0, 5)


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and the given label column as ``label``, excluding the holdout set."""
    labels = read_table(spark, corpus_dir, "labels")
    return labels.filter(~is_label_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    label = col("label").cast("int")
    return (
        labels.filter(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(col("label") == col("highest"))
        .drop("highest")
    )


def sample_labelled_rows(
    df: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` labelled ids and return their rows with ``label``.

    The sampled labels are broadcast to avoid shuffling ``df``.
    """
    valid_labels = clean_labels(labels)
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    # Prefilter to the lowest hash buckets so that only likely candidates reach the final sort.
    fraction = min(1.0, (2 * max_examples + 100) / max(valid_labels.count(), 1))
    sample_df = (
        valid_labels.filter(bucket < fraction * _SAMPLING_BUCKETS)
        .orderBy(bucket, "doc_id")
        .limit(max_examples)
    )
    return df.join(broadcast(sample_df), "doc_id")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table of narrow rows if it is within the row limit; otherwise its joins shuffle."""
    return broadcast(df) if df.count() <= BROADCAST_ROWS.of(df.sparkSession) else df
