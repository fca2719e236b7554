from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from starmart.llm import batches, tokenizing
from starmart.llm.bloom import BloomFilter
from starmart.llm.corpus import in_fold, sample_labelled_rows, clean_labels
from starmart.llm.tokenizing import Encoder, read_tokenizer
from starmart.llm.words import LETTERS_AND_DIGITS, normalize_characters, split_words
from tests.llm.support import (
    canonicalize_rows,
    make_documents,
    make_labels,
    reference_token_ids,
    generate_text,
    tokenizer_file,
)

# Fragments whose byte-level token boundaries depend on the surrounding characters.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    *"as'é.,1!中",
    "ll",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
    | st.text(),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


@settings(max_examples=400, deadline=None, database=None)
@given(texts=edge_case_texts)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, lengths = encoder.encode(pa.array(texts), end_id=7)
    assert ids.tolist() == [
        token for text in texts for token in [*reference_token_ids(text), 7]
    ]
    assert lengths.tolist() == [len(reference_token_ids(text)) + 1 for text in texts]


def test_adjacent_texts_are_encoded_independently(encoder):
    assert encoder.encode(pa.array(["\n\n", "a"]), 0)[0].tolist() == [
        *reference_token_ids("\n\n"),
        0,
        *reference_token_ids("a"),
        0,
    ]


def test_encoding_is_correct_after_cache_eviction(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert encoder.encode(pa.array([generate_text(seed, 50)]), 0)[0].tolist() == [
            *reference_token_ids(generate_text(seed, 50)),
            0,
        ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    name = "word_bpe_49k.json"
    text = "It's  A\ntest, 12."
    ids, _ = Encoder(read_tokenizer(tokenizer_file(name))).encode(
        pa.array([text, ""]), 1
    )
    assert ids.tolist() == [*reference_token_ids(text, name), 1, 1]


@settings(deadline=None, database=None)
@given(texts=edge_case_texts)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts))
    expected = [text.encode().split() for text in texts]
    assert words.lengths.tolist() == list(map(len, expected))
    assert [words.spellings()[code].encode() for code in words.codes] == [
        word for text_words in expected for word in text_words
    ]


def test_shingle_hashes_match_only_for_identical_word_sequences():
    hashes, counts = split_words(
        pa.array(["a b c d", "", "b c d", "b c", "c b d"])
    ).shingle_hashes(3)
    assert counts.tolist() == [2, 0, 1, 1, 1]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 4


def test_normalization_preserves_character_offsets():
    assert (
        normalize_characters("İx, É-9\N{GRINNING FACE}Ж", LETTERS_AND_DIGITS)
        == "ix  é 9 ж"
    )


def test_batch_splitting_preserves_rows_and_order(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["abcd", "", "efgh", "x" * 35, "ij", "klmnopqr", "s"]
    slices = [
        batch["text"].to_pylist()
        for batch in batches.split_text_batches([pa.record_batch({"text": texts})])
    ]
    assert [text for batch in slices for text in batch] == texts
    assert all(len("".join(batch[1:])) < 10 for batch in slices)


def test_udf_receives_invalid_utf8_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    escaped = batches.apply_text_udf(
        lambda texts: pa.array(map(ascii, texts.to_pylist())), "string"
    )
    assert malformed_df.select(escaped).first()[0] == ascii(
        "a\N{REPLACEMENT CHARACTER}b"
    )


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, -3, *range(20)]
    result_df = make_documents(spark, [(doc_id, "") for doc_id in ids]).select(
        "doc_id", in_fold(1, 3)
    )
    assert canonicalize_rows(result_df) == canonicalize_rows(
        (doc_id, doc_id is not None and zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id in ids
    )


def test_drops_invalid_and_conflicting_labels(spark):
    assert canonicalize_rows(
        clean_labels(make_labels(spark, "1,1\n1,1\n2,0\n2,\n3,0\n3,1\n4,7\n,1"))
    ) == [(1, 1), (2, 0)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents(spark, [(n, "") for n in range(900)])
    labels_df = make_labels(spark, [(n, n % 2) for n in range(900)])
    first, second = (
        canonicalize_rows(
            sample_labelled_rows(docs_df, labels_df.repartition(n_partitions), 30)
        )
        for n_partitions in (1, 5)
    )
    assert first == second and len(first) == 30


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(50_000).select("id", xxhash64("id").alias("hash"))
    match_indices = BloomFilter.of(hashes_df.filter("id < 2000")).find(
        hashes_df.toArrow()["hash"].to_numpy()
    )
    assert (
        np.array_equal(match_indices[:2000], np.arange(2000))
        and len(match_indices) <= 2002
    )
