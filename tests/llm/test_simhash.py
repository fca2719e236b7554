from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from starmart.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    simhash_fingerprint,
    group_near_duplicates,
    build_similarity_edges,
    near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    canonicalize_rows,
    make_documents,
    make_edge_case_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import create_df, get_physical_plan


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return components


def find_near_pairs(fingerprints, max_distance=4):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(
        fingerprints := {fingerprint for _, fingerprint in doc_fingerprints},
        find_near_pairs(fingerprints),
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in components[fingerprint]
        ]
        yield doc_id, f"{fingerprint:016x}", min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        ), len(member_ids)


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
@pytest.mark.parametrize("family", [0, 1])
def test_masks_cover_all_differences_at_hamming_distance(distance, family):
    masks = np.array(build_covering_masks(distance, family)).view(np.uint64)
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    assert ((differences[:, None] & masks) == 0).any(axis=1).all()
    assert len(masks) == 2 ** (distance + 1) - 1 and np.bitwise_count(masks).min() >= 32


def test_single_shingle_fingerprint_equals_its_hash(spark):
    row = (
        make_documents(spark, [(1, "One\tTWO  É")])
        .select(simhash_fingerprint(), xxhash64(lit("one two É")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize("block_size", [3, 1_000])
def test_skewed_buckets_preserve_connected_components(spark, block_size):
    rng, fingerprints = Random(0), set()
    for centre in (0, -1, rng.getrandbits(62)):
        flippable_bits = rng.sample(range(63), 24)
        fingerprints.update(
            centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, 5))
            for _ in range(90)
        )
    fingerprints.update({5, 5 - 2**63})
    edges_df = build_similarity_edges(
        create_df(
            spark,
            "fingerprint bigint",
            [(fingerprint,) for fingerprint in fingerprints],
        ),
        4,
        block_size,
    )
    expected = find_connected_components(fingerprints, find_near_pairs(fingerprints))
    assert (
        find_connected_components(fingerprints, edges_df.collect()) == expected
        and len(set(expected.values())) > 3
    )


def test_bucket_too_large_for_tiling_is_rebucketed(spark):
    rng = Random(0)
    ignored_mask = ~build_covering_masks(2)[0] & (2**63 - 1)
    ignored_bits = [1 << bit for bit in range(63) if ignored_mask >> bit & 1]
    fingerprints = {rng.getrandbits(63) & ignored_mask for _ in range(400)}
    fingerprints |= {
        fingerprint ^ sum(rng.sample(ignored_bits, rng.randint(1, 3)))
        for fingerprint in fingerprints
    }
    edges_df = build_similarity_edges(
        create_df(
            spark,
            "fingerprint bigint",
            [(fingerprint,) for fingerprint in fingerprints],
        ),
        2,
        block_size=10,
    )
    assert get_physical_plan(edges_df).count("MapInArrow") == 2
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(fingerprints, find_near_pairs(fingerprints, 2))


def test_repartitions_by_tile_when_broadcast_is_disabled(strained):
    plan = get_physical_plan(
        build_similarity_edges(create_df(strained, "fingerprint bigint", "0\n1\n3"))
    )
    assert re.search(
        r"Exchange hashpartitioning\(mask#\d+L, key#\d+L, low#\d+L, high#", plan
    )


def test_edge_case_groups_match_brute_force(strained):
    assert canonicalize_rows(
        group_near_duplicates(make_edge_case_documents(strained))
    ) == canonicalize_rows(reference_duplicate_groups(EDGE_CASE_ROWS))


def test_near_duplicate_grouping_is_transitive(spark):
    words = generate_text(1, 3_000).split()
    rows = [
        (99 - step, " ".join(words[4 * step : 4 * step + 2_000])) for step in range(60)
    ]
    expected = list(reference_duplicate_groups(rows))
    assert canonicalize_rows(
        group_near_duplicates(make_documents(spark, rows))
    ) == canonicalize_rows(expected)
    largest_component_id = max(expected, key=lambda row: row[3])[2]
    members = {
        int(fingerprint, 16)
        for _, fingerprint, component_id, _ in expected
        if component_id == largest_component_id
    }
    assert len(find_near_pairs(members)) < len(find_near_pairs(members, 64))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(either_session):
    docs = make_edge_case_documents(either_session)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = {*EDGE_CASE_ROWS} - {(2, ""), (3, " \t\n"), (None, None)}
    assert canonicalize_rows(
        deduplicated_df.select("doc_id", "text")
    ) == canonicalize_rows(expected)


def test_drops_only_duplicate_text_when_rows_share_doc_id(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (None, generate_text(2, 50)),
    ]
    assert canonicalize_rows(
        drop_near_duplicates(make_documents(spark, rows))
    ) == canonicalize_rows([rows[0], rows[2]])


def test_empty_input_returns_no_groups(spark):
    empty_df = make_documents(spark, [])
    assert (
        group_near_duplicates(empty_df).count()
        == drop_near_duplicates(empty_df).count()
        == 0
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    assert canonicalize_rows(
        near_duplicate_groups(spark, sample_dir)
    ) == canonicalize_rows(reference_duplicate_groups(read_sample_rows(sample_dir)))
