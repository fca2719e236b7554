"""Helpers for small test corpora. All languages, insults and benchmark items in these tests are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import create_df

SYLLABLES = {
    "north": ["sk", "or", "vin", "ald", "hy", "ef", "gr", "und"],
    "south": ["ma", "ño", "ci", "ta", "lu", "pé", "zi", "qua"],
    "east": ["жи", "да", "лю", "бо", "щу", "фя", "цы", "ше"],
}

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "label",
    "row",
    "name",
    "digest",
    "hash",
    "size",
    "length",
    "piece",
    "start",
    "offset",
    "ids",
    "entry",
    "fingerprint",
    "component_id",
    "count",
    "item",
    "n_words",
    "kept",
    "prefix",
    "depth",
    "tie",
    "origin",
    "end",
    "stride",
    "_block",
    "_source",
    "a.b",
)


def generate_text(seed: int, n_words: int, language: str = "north") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(0, 120_000)

# Null ids and texts, blank texts, duplicate rows, one id with two texts, and a very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (None, generate_text(1, 40)),
    (None, None),
    (5, generate_text(2, 60)),
    (5, generate_text(2, 60)),
    (6, generate_text(3, 30)),
    (6, generate_text(4, 30, "south")),
    (-7, "Ünï \N{GRINNING FACE} 漢字\N{NO-BREAK SPACE}x\r\n\x00 <|endoftext|>"),
    (2**63 - 1, LONG_TEXT),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def make_labels(spark: SparkSession, rows: Iterable[Sequence[Any]]) -> DataFrame:
    return create_df(spark, "doc_id bigint, label int", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS))


def canonicalize_rows(
    rows: DataFrame | Iterable[Sequence[Any]],
) -> list[tuple[Any, ...]]:
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def read_sample_table(sample_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{sample_dir}/{name}.parquet")


def read_sample_rows(sample_dir: str, name: str = "documents") -> list[tuple[int, str]]:
    """Read a sample table as ``(id, text)`` pairs."""
    table = read_sample_table(sample_dir, name)
    return list(zip(table[0].to_pylist(), table["text"].to_pylist()))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
