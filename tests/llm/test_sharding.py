from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit, octet_length, regexp_extract

from starmart.llm.sharding import (
    HASH_BITS,
    assign_shards,
    build_shard_directory,
    document_shards,
    key_hash,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    canonicalize_rows,
    make_documents,
    make_edge_case_documents,
    read_sample_rows,
)
from tests.support import get_physical_plan


def shard_documents(docs, max_bytes):
    return assign_shards(docs, build_shard_directory(docs, max_bytes), max_bytes)


def reference_shard_assignments(rows, max_bytes, prefix=""):
    """Return (doc_id, shard) pairs by recursively splitting (doc_id, hash bits, size) rows on hash prefix."""
    if (
        sum(size for _, _, size in rows) <= max_bytes
        or len({bits for _, bits, _ in rows}) == 1
    ):
        return [(doc_id, f"s{prefix}") for doc_id, _, _ in rows]
    child_buckets = {
        prefix + bit: [row for row in rows if row[1].startswith(prefix + bit)]
        for bit in "01"
    }
    return [
        row
        for child_prefix, child_rows in child_buckets.items()
        for row in reference_shard_assignments(child_rows, max_bytes, child_prefix)
    ]


def expected_shards(docs, max_bytes):
    rows = docs.select("doc_id", key_hash(), "text").collect()
    rows_with_size = [
        (doc_id, f"{hash_value:0{HASH_BITS}b}", len((text or "").encode()))
        for doc_id, hash_value, text in rows
    ]
    return canonicalize_rows(reference_shard_assignments(rows_with_size, max_bytes))


@pytest.mark.parametrize("max_bytes", [120, 3_000, 10**9])
def test_only_oversized_buckets_split(spark, max_bytes):
    docs = make_documents(
        spark, [(doc_id, "é" * (doc_id * 7 % 90)) for doc_id in range(500)]
    )
    assert canonicalize_rows(
        shard_documents(docs, max_bytes).select("doc_id", "shard")
    ) == expected_shards(docs, max_bytes)


def test_adding_documents_preserves_shard_prefixes(spark):
    docs = make_documents(spark, [(doc_id, "x" * 10) for doc_id in range(330)])
    before, after = (
        dict(shard_documents(df, 500).select("doc_id", "shard").collect())
        for df in (docs.limit(300), docs)
    )
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert any(after[doc_id] == shard for doc_id, shard in before.items())


def test_hot_key_is_split_into_shards_within_size_limit(strained, tmp_path):
    rows = (
        [(7, "copy")] * 300
        + [(None, "x" * size) for size in range(40)]
        + [(doc_id, "abc") for doc_id in range(200)]
    )
    sharded_df = shard_documents(make_documents(strained, rows), 100)
    assert canonicalize_rows(sharded_df.drop("shard")) == canonicalize_rows(rows)
    shard_sizes = sharded_df.groupBy("shard").agg(F.sum(octet_length("text"))).collect()
    assert max(size for _, size in shard_sizes) <= 100 and len(shard_sizes) < 60
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas")
        if operator in get_physical_plan(sharded_df)
    ]

    stored_df = write_shards(make_documents(strained, rows), str(tmp_path), 100)
    write_tasks_df = (
        stored_df.where("doc_id = 7")
        .select(regexp_extract(input_file_name(), r"part-\d+", 0))
        .distinct()
    )
    assert (
        canonicalize_rows(stored_df) == canonicalize_rows(sharded_df)
        and write_tasks_df.count() == 3
    )


def test_write_preserves_edge_case_rows_with_one_file_per_shard(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    stored_df = write_shards(
        docs.withColumn("shard", lit(0)), str(tmp_path), max_bytes=1_000
    )
    assert stored_df.columns == [*docs.columns, "shard"]
    assert canonicalize_rows(stored_df.select("doc_id", "text")) == canonicalize_rows(
        EDGE_CASE_ROWS
    )
    assert canonicalize_rows(stored_df.select("doc_id", "shard")) == expected_shards(
        docs, 1_000
    )
    assert set(
        Counter(path.parent for path in tmp_path.glob("shards/*/*.parquet")).values()
    ) == {1}
    directory_df = spark.read.parquet(str(tmp_path / "directory"))
    assert canonicalize_rows(
        directory_df.select("shard", "n_documents")
    ) == canonicalize_rows(stored_df.groupBy("shard").count())


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_shards(make_documents(spark, []), str(tmp_path)).count() == 0


def test_sample_corpus_round_trips_through_shards(spark, sample_dir):
    expected = [
        (doc_id, len(text.encode())) for doc_id, text in read_sample_rows(sample_dir)
    ]
    assert canonicalize_rows(
        document_shards(spark, sample_dir).drop("shard")
    ) == canonicalize_rows(expected)
