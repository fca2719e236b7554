"""An exact edit-distance self-join that avoids comparing all pairs.

Each text is split into segments. Two edits affect at most two segments, so the remaining segments also
appear in any matching text, shifted by at most two characters. Each text emits a signature for every choice
of omitted segments and shifts, and only texts that share a signature are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from starmart.operators.skew import repartition_for_fanout, with_group_totals
from starmart.operators.totals import row_count
from starmart.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Possible length changes of the two edited segments. The longer text of a pair probes for the shorter one.
_LENGTH_DELTAS = ((0, 0), (0, 1), (0, 2), (1, 0), (1, 1), (2, 0), (1, -1), (-1, 1))


def find_similar_texts(rows: DataFrame, block: Sequence[str], text: str) -> DataFrame:
    """Find all pairs of distinct texts with the same blocking key and an edit distance of at most two.

    Returns the ``block`` columns, ``text_a < text_b`` and ``distance``. Rows with a null key or text are ignored.
    """
    texts = rows.select(*block, col(text).alias("text")).dropna().distinct()
    candidates = with_group_totals(texts, block, block_size=row_count()).filter(
        "block_size > 1"
    )
    signatures = _build_signatures(
        repartition_for_fanout(materialize(candidates), *block, "text"), block
    )

    unshifted = signatures.filter("first_growth = 0 and second_growth = 0")
    signature_index = unshifted.select(*block, "signature", col("text").alias("other"))
    return (
        signatures.join(signature_index.hint("merge"), ["signature", *block])
        .select(
            *block,
            least("text", "other").alias("text_a"),
            greatest("text", "other").alias("text_b"),
            levenshtein("text", "other", MAX_EDIT_DISTANCE).alias("distance"),
        )
        .filter("distance > 0")
        .distinct()
    )


def _segment_count(block_size: Column) -> Column:
    """Choose the segment count. Large blocks use more segments, trading extra signatures for better selectivity."""
    return when(block_size <= 100, 3).when(block_size <= 100_000, 6).otherwise(10)


def _build_signatures(texts: DataFrame, block: Sequence[str]) -> DataFrame:
    num_segments = col("segments")
    first_edited = col("first_edited")
    second_edited = col("second_edited")
    first_delta = col("first_growth")
    second_delta = col("second_growth")
    length_deltas = [
        struct(lit(a).alias("first_growth"), lit(b).alias("second_growth"))
        for a, b in _LENGTH_DELTAS
    ]
    variants = (
        texts.withColumn("segments", _segment_count(col("block_size")))
        .withColumn("first_edited", explode(sequence(lit(0), num_segments - 2)))
        .withColumn(
            "second_edited", explode(sequence(first_edited + 1, num_segments - 1))
        )
        .select("*", inline(array(*length_deltas)))
        .withColumn("partner_length", length("text") - first_delta - second_delta)
    )
    # Adjacent edited segments form a single gap, so only their combined length change matters.
    variants = variants.filter(
        (col("partner_length") >= 0)
        & ((second_edited > first_edited + 1) | (first_delta == 0))
    )

    def extract_segments(
        from_segment: Column, to_segment: Column, shift: Column
    ) -> Column:
        start, end = (
            floor(n * col("partner_length") / num_segments)
            for n in (from_segment, to_segment)
        )
        return substring(
            "text", (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    signature = xxhash64(
        "partner_length",
        first_edited,
        second_edited,
        extract_segments(lit(0), first_edited, lit(0)),
        extract_segments(first_edited + 1, second_edited, first_delta),
        extract_segments(second_edited + 1, num_segments, first_delta + second_delta),
    )
    return variants.select(
        *block, "text", first_delta, second_delta, signature.alias("signature")
    )
