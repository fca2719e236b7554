from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_ROWS,
    canonicalize_rows,
    make_documents,
    make_edge_case_documents,
    reference_token_ids,
    generate_text,
)
from tests.support import create_df

BENCHMARK_TEXT = generate_text(77, 25, "south")
CLEAN_ROWS = [
    (n, generate_text(n, 60, language), language)
    for n, language in enumerate(["north", "south"] * 100, start=100)
]
# "slobbit" is a made-up toxic term.
TOXIC_ROWS = [
    (n, f"{generate_text(n, 30)} slobbit {generate_text(-n, 30)}", "north")
    for n in range(1_000, 1_030)
]
NON_ALPHABETIC_ROWS = [(2_000, None, None), (2_001, "1 2 3 ...", "north")]
DUPLICATE_DOCS = [
    (3_000, CLEAN_ROWS[0][1], "north"),
    (3_001, CLEAN_ROWS[0][1].upper().replace(" ", "\n"), "north"),
]
CONTAMINATED_DOCS = [
    (
        4_000,
        f"{generate_text(4_000, 900)} {BENCHMARK_TEXT} {generate_text(4_001, 900)}",
        "north",
    )
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            "doc_id bigint, text string, lang string",
            CLEAN_ROWS
            + TOXIC_ROWS
            + NON_ALPHABETIC_ROWS
            + DUPLICATE_DOCS
            + CONTAMINATED_DOCS,
        ),
        "labels": (
            "doc_id bigint, toxic int",
            [(row[0], int(row in TOXIC_ROWS)) for row in CLEAN_ROWS + TOXIC_ROWS],
        ),
        "benchmark": ("item_id bigint, text string", [(1, BENCHMARK_TEXT)]),
    }
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).coalesce(2).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_pipeline_filters_expected_rows_per_stage_and_packs_clean_documents(
    spark, corpus_dir, tmp_path
):
    packed_df = corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    expected_by_stage = [
        CLEAN_ROWS + NON_ALPHABETIC_ROWS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_ROWS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
        CLEAN_ROWS + CONTAMINATED_DOCS,
        CLEAN_ROWS,
    ]
    for (name, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        assert canonicalize_rows(
            spark.read.parquet(str(tmp_path / name))
        ) == canonicalize_rows(expected), name
    expected_lengths = [
        (doc_id, len(reference_token_ids(text)) + 1) for doc_id, text, _ in CLEAN_ROWS
    ]
    assert canonicalize_rows(packed_df.select("doc_id", "length")) == canonicalize_rows(
        expected_lengths
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    docs = make_edge_case_documents(spark)
    result_df = stage(spark, docs, corpus_dir)
    if name == "packing":
        assert result_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert (
            result_df.columns == docs.columns
            and result_df.filter("doc_id in (5, 6)").distinct().count() == 3
        )
    assert stage(spark, make_documents(spark, []), corpus_dir).count() == 0
