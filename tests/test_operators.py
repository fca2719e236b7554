"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    expr,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from starmart.operators import similarity
from starmart.operators.baskets import Baskets
from starmart.operators.components import connected_components
from starmart.operators.constraints import (
    count_violations,
    first_violation,
    optional,
    required,
    find_unmatched_values,
)
from starmart.operators.lookups import lookup_or_unknown, update_from
from starmart.operators.ordering import (
    assign_surrogate_keys,
    with_adjacent_rows,
    with_running_totals,
)
from starmart.operators.rows import first_per_key
from starmart.operators.similarity import find_similar_texts
from starmart.operators.skew import (
    SkewSplit,
    find_hot_keys,
    salted_join,
    tiled_join,
    with_group_totals,
)
from starmart.operators.temporal import (
    Periods,
    asof_join,
    with_max_effective_value,
    period_join,
)
from starmart.operators.totals import max_of, min_of, row_count, sum_of
from tests.support import assert_rows, assert_same_table, create_df


@pytest.fixture
def random():
    return Random(11)


@pytest.fixture
def lopsided(strained, random):
    """Return a DataFrame skewed on key 1, where about half of that key's rows are identical. Both columns have nulls."""
    rows = [
        (random.choice([1, 1, 1, 2, None]), random.choice([None, *range(-20, 20)]))
        for _ in range(300)
    ]
    return create_df(
        strained,
        "key int, value int",
        rows + [(1, 5)] * 200 + [(3, None), (4, 1), (4, 1)],
    )


def random_timestamp(random):
    typical_timestamp = datetime(2009, 1, 1) + timedelta(
        hours=12 * random.randrange(60)
    )
    return random.choice(
        [typical_timestamp] * 20 + [None, datetime(1, 1, 2), datetime(9999, 12, 30)]
    )


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_aggregates(lopsided, keys):
    order_by = [desc_nulls_first("value"), "key"]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    assert_same_table(
        with_running_totals(
            lopsided,
            keys,
            order_by,
            n=row_count(),
            total=sum_of("value"),
            low=min_of("value"),
        ),
        lopsided.withColumns(
            {
                "n": F.count("*").over(window),
                "total": F.sum("value").over(window),
                "low": F.min("value").over(window),
            }
        ),
    )


def test_running_totals_distribute_duplicate_rows_across_partitions(strained):
    duplicates = strained.range(0, 3_000, numPartitions=12).select(
        lit(1).alias("key"), lit(5).alias("value")
    )
    numbered = with_running_totals(duplicates, ["key"], ["value"], n=row_count())
    assert len(numbered.inputFiles()) == 3
    assert_rows(numbered.select("n"), [(n,) for n in range(1, 3_001)])


def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(strained):
    ids = create_df(strained, "id string", [(str(number),) for number in range(200)])
    expected = list(enumerate(sorted(map(str, range(200))), start=11))
    for partitioned_ids in (ids.coalesce(1), ids.repartition(7)):
        assert_rows(
            assign_surrogate_keys(partitioned_ids, ["id"], "key", after=10), expected
        )


def test_adjacent_rows_match_lag_and_lead_across_buckets(lopsided):
    df = lopsided.filter("value is not null").distinct()
    result = with_adjacent_rows(df, ["key"], "value", floor(col("value") / 3))
    window = Window.partitionBy("key").orderBy("value")
    assert_same_table(
        result.withColumns(
            {"previous": col("previous.value"), "next": col("next.value")}
        ),
        df.withColumns(
            {"previous": lag("value").over(window), "next": lead("value").over(window)}
        ),
    )


def test_group_totals_match_window_aggregates_with_and_without_skew_split(lopsided):
    window = Window.partitionBy("key")
    expected = lopsided.withColumns(
        {"total": F.sum("value").over(window), "high": F.max("value").over(window)}
    )
    aggregates = {"total": sum_of("value"), "high": max_of("value")}
    assert_same_table(with_group_totals(lopsided, ["key"], **aggregates), expected)

    split = SkewSplit.by("key", lopsided)
    assert_rows(split.hot.select("key").distinct(), "1\n2")
    assert_same_table(split.with_totals(["key"], **aggregates).rows(), expected)


def test_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(90_000).select(
        when(col("id") < 30_000, -1).otherwise(col("id")).alias("key")
    )
    assert find_hot_keys("key", df).values == (-1,)


def test_salted_join_matches_inner_join(lopsided):
    right = lopsided.distinct().withColumnRenamed("value", "other")
    assert_same_table(
        salted_join(lopsided, right, ["key"]), lopsided.join(right, "key")
    )


def test_tiled_join_matches_inner_join(either_session):
    left = either_session.range(900).selectExpr(
        "nullif(least(id % 9, 3), 0) as key", "id % 2 as a"
    )
    right = either_session.range(700).selectExpr(
        "if(id < 230, 3, id % 300) as key", "1 as b"
    )
    assert_same_table(tiled_join(left, right, ["key"]), left.join(right, "key"))


def test_salted_join_distributes_high_fanout_output_across_partitions(spark):
    left, right = (
        spark.range(500).selectExpr("id div 500 as key", f"id as {name}")
        for name in ("a", "b")
    )
    partition_counts = (
        salted_join(left, right, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(size for _, size in partition_counts) < 500 * 500 / 4


def test_asof_join_returns_latest_effective_change(either_session, random):
    keys = [1, 1, 1, 2, 3, None]
    changes = {
        (random.choice(keys), random_timestamp(random)): random.choice(
            [None, *range(9)]
        )
        for _ in range(60)
    }
    rows = [(random.choice([*keys, 4]), random_timestamp(random)) for _ in range(400)]

    def get_effective_change(key, at):
        change_times = [
            since
            for change_key, since in changes
            if key and at and since and change_key == key and since <= at
        ]
        return (
            (max(change_times), changes[key, max(change_times)])
            if change_times
            else (None, None)
        )

    change_rows = [(*key_and_time, value) for key_and_time, value in changes.items()]
    joined = asof_join(
        create_df(either_session, "key int, at timestamp_ntz", rows),
        create_df(
            either_session, "key int, since timestamp_ntz, value int", change_rows
        ),
        on=["key"],
        at="at",
        since="since",
    )
    assert_rows(joined, [(*row, *get_effective_change(*row)) for row in rows])


def test_period_joins_match_all_active_periods(either_session, random):
    periods = [
        (
            random_timestamp(random),
            random_timestamp(random),
            random.randrange(6),
            random.randrange(50),
        )
        for _ in range(40)
    ]
    periods += [
        periods[0],
        (datetime(2009, 1, 9), None, 0, None),
        (datetime(2009, 1, 9), None, None, 99),
    ]
    rows = [
        (random_timestamp(random), random.choice([None, *range(-1, 6)]))
        for _ in range(300)
    ]
    rows += [(end + timedelta(microseconds=1), 5) for _, end, _, _ in periods if end]

    def get_matching_periods(at, size):
        candidates = [
            period for period in periods if None not in (at, size, period[0], period[2])
        ]
        return [
            period
            for period in candidates
            if period[0] <= at <= (period[1] or at) and period[2] <= size
        ]

    def get_max_value(row):
        return max(
            (value for *_, value in get_matching_periods(*row) if value is not None),
            default=None,
        )

    left = create_df(either_session, "at timestamp_ntz, size int", rows)
    periods_df = create_df(
        either_session,
        "start timestamp_ntz, end timestamp_ntz, low int, value int",
        periods,
    )
    right = Periods(periods_df, "start", "end")
    assert_rows(
        period_join(left, right, "at", expr("low <= size"), "left"),
        [
            (*row, *period)
            for row in rows
            for period in get_matching_periods(*row) or [(None,) * 4]
        ],
    )
    assert_rows(
        with_max_effective_value(left, right, "at", "value", "size", "low"),
        [(*row, get_max_value(row)) for row in rows],
    )


def test_connected_components_handle_long_chains_and_hubs(spark, random):
    chain = random.sample(range(1_000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2_999, spoke) for spoke in range(2_000, 2_200)),
        (5_000, 5_001),
        (5_001, 5_000),
    ]
    components = connected_components(
        create_df(spark, "a int, b int", [*edges, (7_000, 7_000), (None, 5_000)])
    )
    members = defaultdict(set)
    for node, component in components.collect():
        members[component].add(node)
    assert sorted(members.values(), key=len) == [
        {5_000, 5_001},
        {2_999, *range(2_000, 2_200)},
        set(chain),
    ]
    assert all(component in nodes for component, nodes in members.items())


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_find_similar_texts_returns_all_matches_for_any_block_size(
    spark, random, monkeypatch, as_if_huge
):
    if as_if_huge:
        segment_count = similarity._segment_count
        monkeypatch.setattr(
            similarity, "_segment_count", lambda size: segment_count(size * 1_000_000)
        )

    def add_typos(word):
        for _ in range(random.randrange(4)):
            index = random.randrange(len(word) + 1)
            word = (
                word[:index]
                + random.choice(["", "a", "é", "😀"])
                + word[index + random.randrange(2) :]
            )
        return word

    # The names and their misspellings are synthetic test data.
    blocks = {
        "short": {
            "".join(letters)
            for length in range(4)
            for letters in product("ab", repeat=length)
        },
        "crowded and short": {
            "".join(letters)
            for length in range(7)
            for letters in product("ab", repeat=length)
        },
        "small": {add_typos("mara sample") for _ in range(60)},
        "crowded": {
            add_typos(random.choice(["mara sample", "marta de la example"]))
            for _ in range(300)
        },
    }
    assert len(blocks["crowded"]) > 100 > len(blocks["small"])
    rows = [(block, word) for block, words in blocks.items() for word in words]
    pairs = [
        (block, *pair)
        for block, words in blocks.items()
        for pair in combinations(sorted(words), 2)
    ]
    pairs_with_distance = [(*pair, edit_distance(*pair[1:])) for pair in pairs]
    texts = create_df(
        spark,
        "block string, word string",
        [*rows, *rows[:9], (None, "a"), (None, "b"), ("short", None)],
    )
    assert_rows(
        find_similar_texts(texts, ["block"], "word"),
        [pair for pair in pairs_with_distance if pair[-1] <= 2],
    )


@pytest.mark.parametrize("short_items", [4, 500])
def test_frequent_pair_and_itemset_counts_are_exact(
    either_session, random, short_items
):
    basket_items = [
        random.choices(range(9), k=random.randrange(1, 7)) for _ in range(60)
    ] + [range(30), range(5, 40, 2)]
    rows = [
        (basket, item) for basket, items in enumerate(basket_items) for item in items
    ] + [(None, 1), (99, None)]
    baskets = Baskets.of(
        create_df(either_session, "cart int, article int", rows),
        "cart",
        "article",
        short_items,
    )
    itemsets = [sorted(set(items)) for items in basket_items]
    assert baskets.count == len(basket_items)

    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    assert_rows(
        baskets.frequent_pairs(2),
        [(*pair, count) for pair, count in pair_counts.items() if count >= 2],
    )

    subsets = (
        subset for size in range(1, 10) for subset in combinations(range(9), size)
    )
    support_counts = {
        subset: sum(set(subset) <= set(items) for items in itemsets)
        for subset in subsets
    }
    actual = sorted(
        (tuple(itemset), count) for itemset, count in baskets.frequent_sets(3).collect()
    )
    assert actual == sorted(
        (subset, count) for subset, count in support_counts.items() if count >= 3
    )


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    oversized_basket = spark.range(200_000).selectExpr("-1L as cart", "id as article")
    two_item_baskets = spark.range(200_000).selectExpr(
        "id div 2 as cart", "id as article"
    )
    pairs = Baskets.of(
        oversized_basket.union(two_item_baskets), "cart", "article"
    ).frequent_pairs(2)
    assert_rows(
        pairs.groupBy(expr("item_b - item_a"), "basket_count").count(), "1,2,100000"
    )


def test_first_per_key_selects_whole_row_with_nulls_last(spark):
    df = create_df(
        spark,
        "key int, name string, city string",
        "1,,a\n1,b,\n1,b,z\n1,c,a\n2,,\n,b,b\n,a,c",
    )
    assert_rows(first_per_key(df, ["key"], ["name", "city"]), "1,b,z\n2,,\n,a,c")


def test_update_and_lookup_preserve_all_rows(spark):
    target = create_df(spark, "id int, name string", "1,old\n1,old\n2,old\n3,old\n,old")
    source = create_df(
        spark, "source_id int, new_name string", "1,new\n2,\n,new\n9,new"
    )
    updated = update_from(
        target, source, expr("id = source_id"), {"name": col("new_name")}
    )
    assert_rows(updated, "1,new\n1,new\n2,\n3,old\n,old")

    lookup_result = lookup_or_unknown(
        target.select("id"),
        create_df(spark, "id int, key int", "1,10\n,11"),
        "id",
        "key",
    )
    assert_rows(lookup_result, "1,10\n1,10\n2,-1\n3,-1\n,-1")


def test_detects_constraint_violations(spark):
    df = create_df(spark, "id int, name string", "1,abc\n,abcd\n2,ábcd\n2,\n3,ábc")
    rules = [required("id"), optional("name", 3)]
    assert_rows(count_violations(df, rules), "id,5,1,0\nname,5,0,2")
    assert_rows(
        df.select(first_violation(rules)).toDF("reason").dropna(),
        "id is missing\nname is over 3 characters",
    )
    assert_rows(
        find_unmatched_values(
            df.select("id"), create_df(spark, "code string", "1\n1\n03")
        ),
        "2,2\n3,1",
    )
