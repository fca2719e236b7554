"""Pack documents into training sequences, splitting only those that exceed the sequence length.

A single bin-packing plan covers the whole corpus. Spark counts the chunks of each length, ``plan_bins`` assigns
a placement to the n-th chunk of each length, and Spark ranks the chunks and joins them to the plan.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from starmart.llm.batches import Batches, map_batches, split_text_batches
from starmart.llm.bin_plan import Placement, plan_bins
from starmart.llm.corpus import select_id_and_text, read_table
from starmart.llm.ragged import (
    to_binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from starmart.llm.tokenizing import read_tokenizer, worker_encoder
from starmart.operators.ordering import with_running_totals
from starmart.operators.totals import row_count
from starmart.scratch import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


def chunk_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append the EOS token ``end_id``, and split it into chunks of ``capacity`` tokens.

    The first chunk holds the remainder. Each chunk has ``doc_id``, its index ``piece``, its ``start`` offset in the
    document, its ``length``, its token ``ids`` and their checksum ``ids_crc32``. A null or empty text yields one
    chunk containing only the EOS token. Rows are chunked independently, including those with null or duplicate ids.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    chunk_batches = partial(
        _tokenize_and_chunk, read_tokenizer(tokenizer_file), capacity, end_id
    )
    chunks = map_batches(
        select_id_and_text(docs),
        chunk_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``, overwriting those columns if present.

    Sequence ids, and the tokens within each sequence, are contiguous from 0. Rows of equal length are placed in
    input order. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    Other columns are written once and shuffled once, so drop ``ids`` if only the placements are needed.
    """
    payload = chunks.drop("sequence_id", "offset")
    keyed_chunks = materialize(
        payload.select(
            monotonically_increasing_id().alias("row"), struct("*").alias("piece")
        )
    )
    placements = _assign_placements(
        keyed_chunks.select("row", col("piece.length").cast("long").alias("length")),
        capacity,
    )
    return keyed_chunks.join(placements.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and the ``doc_ids`` and ``offsets`` needed for attention masks."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _tokenize_and_chunk(
    tokenizer: str, capacity: int, end_id: int, batches: Batches
) -> Batches:
    encoder = worker_encoder(tokenizer)
    for docs in split_text_batches(batches):
        token_ids, lengths = encoder.encode(docs["text"], end_id)
        n_chunks = -(-lengths // capacity)
        doc_idx = parent_indices(n_chunks)
        chunk_idx = concat_ranges(0, n_chunks)
        end = lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * capacity
        start = np.maximum(end - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
            }
        )


def _assign_placements(chunk_lengths: DataFrame, capacity: int) -> DataFrame:
    # Map invalid lengths to 0, which plan_bins rejects, so at most capacity + 1 rows are collected to the driver.
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    placements = plan_bins(
        dict(chunk_lengths.groupBy(length_or_zero).count().collect()), capacity
    )
    columns = np.array(placements, np.int64).reshape(-1, len(Placement._fields)).T
    plan = chunk_lengths.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, columns)))
    )

    ranked = with_running_totals(chunk_lengths, ["length"], ["row"], seen=row_count())
    rank = col("seen") - 1
    return (
        ranked.join(broadcast(plan), "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .withColumn("turn", rank - col("first_rank"))
        .select(
            "row",
            expr("first_bin + turn div per_bin").alias("sequence_id"),
            expr("first_offset + turn % per_bin * length").alias("offset"),
        )
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the corpus into 1,024-token sequences and return the placement of each document chunk."""
    return pack_chunks(
        chunk_documents(read_table(spark, corpus_dir, "documents")).drop("ids")
    )
