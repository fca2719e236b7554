from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.bin_plan import plan_bins
from starmart.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    packed_sequences,
)
from starmart.llm.tokenizing import TOKEN_ID_DTYPE
from tests.llm.support import (
    EDGE_CASE_ROWS,
    canonicalize_rows,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def reference_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(text), 2], TOKEN_ID_DTYPE)
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, zlib.crc32(
                token_ids[start:end]
            )


def reference_sequence_lengths(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bin_loads = []
    while large_lengths:
        bin_loads.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if bin_loads[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            bin_loads[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads.remove(max(candidates))
        bin_loads.append(max(candidates, default=0) + length)
    return sorted(bin_loads)


def contiguous_sequence_lengths(placements):
    """Return sorted sequence lengths from (sequence_id, offset, length) rows, asserting no gaps or overlaps."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    assert sorted(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks))
        assert offsets == (0, *accumulate(lengths))[:-1]
    return sorted(sum(length for _, length in chunks) for chunks in sequences.values())


@settings(max_examples=300, deadline=None, database=None)
@given(capacity=st.integers(1, 40), data=st.data())
def test_bin_plan_matches_per_item_packing(capacity, data):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(0, 12)))
    plan = plan_bins(counts, capacity)
    placements = [
        (
            step.first_bin + i // step.per_bin,
            step.first_offset + i % step.per_bin * step.length,
            step.length,
        )
        for step in plan
        for i in range(step.end_rank - step.first_rank)
    ]
    assert contiguous_sequence_lengths(placements) == reference_sequence_lengths(
        list(Counter(counts).elements()), capacity
    )
    ranks = [
        (step.length, rank)
        for step in plan
        for rank in range(step.first_rank, step.end_rank)
    ]
    assert sorted(ranks) == sorted(
        (length, rank) for length, count in counts.items() for rank in range(count)
    )


def test_bin_plan_stays_small_for_a_trillion_chunks():
    rng = np.random.default_rng(0)
    assert (
        len(
            plan_bins(
                {length: int(rng.integers(2e9)) for length in range(1, 1025)}, 1024
            )
        )
        < 8 * 1024
    )


def test_edge_case_rows_are_chunked_packed_and_assembled_losslessly(strained):
    packed_df = pack_chunks(
        chunk_documents(make_edge_case_documents(strained), capacity=100), capacity=100
    )
    assert canonicalize_rows(packed_df.select(*PIECE_COLUMNS)) == canonicalize_rows(
        reference_pieces(EDGE_CASE_ROWS, 100)
    )
    assert (
        max(
            contiguous_sequence_lengths(
                packed_df.select("sequence_id", "offset", "length").collect()
            )
        )
        == 100
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset : 4 * (chunk.offset + chunk.length)]
            == chunk.ids
        )
        assert (chunk.offset, chunk.doc_id) in zip(sequence.offsets, sequence.doc_ids)


def test_packing_handles_skewed_lengths_and_preserves_extra_columns(strained):
    lengths = [7] * 600 + list(range(1, 31)) * 5
    chunks_df = with_conflicting_columns(
        create_df(strained, "tokens int", [(length,) for length in lengths])
    )
    packed_df = pack_chunks(
        chunks_df.drop("length").withColumnRenamed("tokens", "length"), capacity=30
    )
    assert contiguous_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    ) == reference_sequence_lengths(lengths, 30)
    assert packed_df.filter(
        "row = 'extra' and piece = 'extra' and `a.b` = 'extra'"
    ).count() == len(lengths)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_chunks(create_df(spark, "length int", [(5,), (length,)]), capacity=10)


def test_empty_input_returns_no_chunks(spark):
    assert pack_chunks(chunk_documents(make_documents(spark, []))).count() == 0


def test_packs_sample_corpus_with_minimal_padding(spark, sample_dir):
    packed_df = packed_sequences(spark, sample_dir)
    assert canonicalize_rows(packed_df.select(*PIECE_COLUMNS)) == canonicalize_rows(
        reference_pieces(read_sample_rows(sample_dir), 1024)
    )
    sequence_lengths = contiguous_sequence_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert max(sequence_lengths) <= 1024 and sum(sequence_lengths) > 0.995 * 1024 * len(
        sequence_lengths
    )
