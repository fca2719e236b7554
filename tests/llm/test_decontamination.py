from __future__ import annotations

from fractions import Fraction
from random import Random

import pytest
import regex

from starmart.llm import decontamination
from starmart.llm.decontamination import (
    benchmark_contamination,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    index_signatures,
    sketch_items,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    canonicalize_rows,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df


def make_benchmark(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", rows)
    )


def shingles(text, shingle_size):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_matches(docs, items, shingle_size=5, min_containment="0.8"):
    shingled_items = [
        (item_id, shingles(text, shingle_size)) for item_id, text in items
    ]
    for doc_id, doc_shingles in (
        (doc_id, shingles(text, shingle_size)) for doc_id, text in docs
    ):
        for item_id, item_shingles in shingled_items:
            if item_shingles and Fraction(
                len(item_shingles & doc_shingles), len(item_shingles)
            ) >= Fraction(min_containment):
                yield doc_id, item_id, len(item_shingles & doc_shingles) / len(
                    item_shingles
                )


@pytest.mark.parametrize(("width", "least"), [(5, "0.8"), (3, "0.5"), (5, "1")])
def test_partial_leaks_match_brute_force(strained, monkeypatch, width, least):
    monkeypatch.setattr(decontamination, "_ITEMS_PER_ROW", 7)
    rng = Random(0)
    items = [(n, generate_text(n, 5 + 3 * n, "south")) for n in range(30)]

    def sample_excerpt():
        words = rng.choice(items)[1].split()
        return " ".join(words[: round(len(words) * rng.uniform(0.6, 1.1))])

    docs = [
        (
            n,
            f"{generate_text(n, 10 * n)} {sample_excerpt().upper()}, {generate_text(-n, 9)}\n{sample_excerpt()}",
        )
        for n in range(150)
    ]
    leaks_df = find_leaks(
        make_documents(strained, docs),
        make_benchmark(strained, items),
        width,
        float(least),
    )
    expected = canonicalize_rows(brute_force_matches(docs, items, width, least))
    assert canonicalize_rows(leaks_df) == expected and 50 < len(expected) < 300


def test_containment_threshold_is_inclusive(spark):
    words = generate_text(1, 19, "south").split()
    docs_df = make_documents(
        spark, [(1, " ".join(words[:16])), (2, " ".join(words[:15]))]
    )
    assert canonicalize_rows(
        find_leaks(docs_df, make_benchmark(spark, [(9, " ".join(words))]))
    ) == [(1, 9, 0.8)]


def test_signature_length_depends_on_size_partition(spark):
    benchmark_df = make_benchmark(
        spark, [(n, " ".join(map(str, range(n + 4)))) for n in (1, 10, 16, 100)]
    )
    sketches_df = sketch_items(benchmark_df, 5, 0.8).selectExpr(
        "size_limit", "size(signature)", "min_hits"
    )
    assert sorted(canonicalize_rows(sketches_df)) == [
        (1, 1, 1),
        (16, 8, 5),
        (16, 8, 6),
        (128, 52, 32),
    ]


def test_shared_template_yields_few_candidates_and_no_false_negatives(spark):
    items = [
        (n, f"which of the following is true {generate_text(n, 20, 'south')}")
        for n in range(200)
    ]
    index_df = index_signatures(sketch_items(make_benchmark(spark, items), 5, 0.8))
    assert index_df.groupBy("hash").count().filter("count > 8").isEmpty()

    docs = [(n, " ".join(text.split()[n % 7 : 26 - n % 3])) for n, text in items]
    assert canonicalize_rows(
        find_leaks(make_documents(spark, docs), make_benchmark(spark, items))
    ) == canonicalize_rows(brute_force_matches(docs, items))


def test_handles_edge_cases_in_corpus_and_benchmark(either_session):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, "One!"),
        (None, suffix),
        *[(5, generate_text(2, 60))] * 2,
        (6, generate_text(3, 9)),
    ]
    docs_df = make_edge_case_documents(either_session)
    benchmark_df = make_benchmark(either_session, items)
    assert canonicalize_rows(find_leaks(docs_df, benchmark_df)) == canonicalize_rows(
        brute_force_matches(EDGE_CASE_ROWS, items)
    )

    contaminated = {"one", LONG_TEXT, generate_text(2, 60), generate_text(3, 30)}
    expected_flags = [
        (
            doc_id,
            text in contaminated,
            int(text in contaminated),
            float(text in contaminated),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert canonicalize_rows(
        flag_contaminated(docs_df, benchmark_df)
    ) == canonicalize_rows(expected_flags)
    assert canonicalize_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == canonicalize_rows(
        row for row in docs_df.collect() if row.text not in contaminated
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    docs_df = make_documents(spark, [(1, "some words")])
    benchmark_df = make_benchmark(spark, [(1, "some words")])
    assert canonicalize_rows(flag_contaminated(docs_df, benchmark_df.limit(0))) == [
        (1, False, 0, 0.0)
    ]
    assert flag_contaminated(docs_df.limit(0), benchmark_df).count() == 0


def test_sample_corpus_flags_match_brute_force(spark, sample_dir):
    docs = read_sample_rows(sample_dir)
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in brute_force_matches(
            docs, read_sample_rows(sample_dir, "benchmark")
        )
    }
    flags_df = benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert contaminated_ids and canonicalize_rows(flags_df) == canonicalize_rows(
        (doc_id, doc_id in contaminated_ids) for doc_id, _ in docs
    )
