from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from starmart.llm.simple8b import (
    VALUES_PER_BLOCK,
    COUNTS,
    WIDTHS,
    WORD_DTYPE,
    PackedIntegers,
    pack,
)
from starmart.llm.token_files import (
    MAGIC,
    Segment,
    read_token_files,
    stored_token_ids,
    write_token_files,
)
from starmart.llm.tokenizing import TOKEN_ID_DTYPE
from tests.llm.support import (
    EDGE_CASE_ROWS,
    canonicalize_rows,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
    read_sample_rows,
)

bit_width_runs = st.lists(
    st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8
)


def generate_values(widths_and_counts):
    rng = np.random.default_rng(0)
    runs = [
        rng.integers(0, 2**width - 1, count, WORD_DTYPE, endpoint=True)
        for width, count in widths_and_counts
    ]
    return np.concatenate([np.zeros(0, WORD_DTYPE), *runs])


def reference_greedy_pack(block):
    while block:
        selector_fits = (
            count <= len(block) and max(block[:count]) < 2**width
            for count, width in zip(COUNTS, WIDTHS)
        )
        selector = list(selector_fits).index(True)
        word_values, block = block[: COUNTS[selector]], block[COUNTS[selector] :]
        yield selector << 60 | sum(
            value << slot * WIDTHS[selector] for slot, value in enumerate(word_values)
        )


@settings(deadline=None, database=None)
@given(runs=bit_width_runs, data=st.data())
def test_pack_round_trips_arbitrary_values_and_ranges(runs, data):
    values = generate_values(runs)
    packed, trailing_words = PackedIntegers.from_words(
        np.append(pack(values).to_words(), np.array([9], WORD_DTYPE))
    )
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert np.array_equal(packed.unpack(), values) and trailing_words.tolist() == [9]
    assert np.array_equal(packed.unpack(start, stop), values[start:stop])


def test_pack_matches_greedy_reference_for_all_selectors():
    values = generate_values(
        [
            (0, 360),
            *((width, 2 * count) for count, width in zip(COUNTS[2:], WIDTHS[2:])),
            (16, 3_000),
        ]
    )
    blocks = values[: 3 * VALUES_PER_BLOCK].reshape(3, -1)
    packed = pack(blocks.ravel())
    assert packed.words.tolist() == [
        word for block in blocks.tolist() for word in reference_greedy_pack(block)
    ]
    assert set((packed.words >> 60).tolist()) == set(range(16))


def test_values_at_or_above_60_bit_max_are_escaped():
    values = np.array([2**60 - 2, 2**60 - 1, 1, 2**64 - 1], WORD_DTYPE)
    assert pack(values).escapes.tolist() == [2**60 - 1, 2**64 - 1]
    assert np.array_equal(pack(values).unpack(), values)
    with pytest.raises(IndexError):
        pack(values).unpack(0, 5)


def test_edge_case_rows_round_trip_in_doc_id_order(strained, tmp_path):
    output_dir = str(tmp_path / "token files")
    write_token_files(make_edge_case_documents(strained), output_dir, end_id=9)
    stored_rows = sorted(
        read_token_files(strained, output_dir).collect(), key=lambda row: row.start
    )

    actual = [
        (row.doc_id, np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist())
        for row in stored_rows
    ]
    assert canonicalize_rows(actual) == canonicalize_rows(
        (doc_id, [*reference_token_ids(text), 9]) for doc_id, text in EDGE_CASE_ROWS
    )
    assert [row.doc_id for row in stored_rows] == [
        -7,
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        6,
        2**63 - 1,
        None,
        None,
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]


@pytest.fixture
def stored_folder(strained, tmp_path):
    write_token_files(
        make_documents(
            strained, [(doc_id, generate_text(doc_id, 300)) for doc_id in range(60)]
        ),
        str(tmp_path),
    )
    return tmp_path


def test_reads_only_requested_doc_id_range(spark, stored_folder):
    expected_df = read_token_files(spark, str(stored_folder)).filter(
        "doc_id between 17 and 42"
    )
    assert canonicalize_rows(
        read_token_files(spark, str(stored_folder), (17, 42))
    ) == canonicalize_rows(expected_df)
    assert read_token_files(spark, str(stored_folder), (100, 200)).count() == 0


def test_files_can_be_read_without_spark_and_are_never_overwritten(
    spark, stored_folder
):
    file_contents = [path.read_bytes() for path in sorted(stored_folder.glob("*.s8b"))]
    assert len(file_contents) > 1 and all(
        content.startswith(MAGIC) for content in file_contents
    )
    assert [
        doc_id
        for content in file_contents
        for doc_id in Segment.from_bytes(content).doc_ids
    ] == list(range(60))
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, []), str(stored_folder))


def test_read_ignores_failed_task_output_and_detects_corruption(spark, stored_folder):
    first_file = min(stored_folder.glob("*.s8b"))
    (stored_folder / "part-000000-0.s8b").write_bytes(first_file.read_bytes()[:100])
    assert read_token_files(spark, str(stored_folder)).count() == 60

    # Intentionally corrupt the file.
    first_file.write_bytes(
        first_file.read_bytes()[:200] + b"garbage!" + first_file.read_bytes()[208:]
    )
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(stored_folder)).collect()


def test_empty_input_writes_empty_index(spark, tmp_path):
    write_token_files(make_documents(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_corpus_round_trips_through_token_files(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_rows(sample_dir)):
        token_ids = np.array([*reference_token_ids(text), 0], TOKEN_ID_DTYPE)
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert canonicalize_rows(stored_token_ids(spark, sample_dir)) == canonicalize_rows(
        expected
    )
