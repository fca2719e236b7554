"""Exact item co-occurrence counts for baskets of any size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    isnotnull,
    posexplode,
    size,
    sort_array,
)

from starmart.operators.lookups import join_aggregate
from starmart.operators.rows import union_by_name
from starmart.operators.skew import SkewSplit, repartition_for_fanout, salted_join
from starmart.scratch import materialize

MAX_SHORT_BASKET_ITEMS = 500


@dataclass(frozen=True)
class Baskets:
    """Baskets of distinct items, stored as sorted arrays (``short``) or as one row per item (``long``)."""

    short: DataFrame
    long: DataFrame | None
    count: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        max_short_items: int = MAX_SHORT_BASKET_ITEMS,
    ) -> Baskets:
        """Group rows into baskets, ignoring nulls and duplicates. Hot-key baskets are never collected into arrays."""
        basket_items = SkewSplit.by(
            "basket", df.select(basket_col, item_col).toDF("basket", "item").dropna()
        )
        basket_arrays = materialize(
            basket_items.usual.repartition("basket")
            .groupBy("basket")
            .agg(sort_array(collect_set("item")).alias("items"))
        )
        is_short = size("items") <= max_short_items
        array_count, short_count = basket_arrays.agg(
            F.count("*"), count_if(is_short)
        ).first()
        if basket_items.hot is None and short_count == array_count:
            return cls(basket_arrays, None, short_count)

        long_baskets = basket_arrays.filter(~is_short).select(
            "basket", explode("items").alias("item")
        )
        long_baskets = materialize(
            long_baskets
            if basket_items.hot is None
            else union_by_name(long_baskets, basket_items.hot.distinct())
        )
        return cls(
            basket_arrays.filter(is_short),
            long_baskets,
            short_count + long_baskets.select("basket").distinct().count(),
        )

    def item_counts(self) -> DataFrame:
        """Count the baskets that contain each ``item``, as ``basket_count``."""
        items = self.short.select(explode("items").alias("item"))
        if self.long is not None:
            items = union_by_name(items, self.long.select("item"))
        return _count_frequent(items, 1)

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return the pairs ``item_a < item_b`` found in at least ``min_count`` baskets, with ``basket_count``.

        Pairs from short baskets are aggregated map-side, so only their counts are shuffled.
        """
        exploded = self.short.select(
            "items", posexplode("items").alias("place", "item_a")
        )
        later_items = F.slice("items", col("place") + 2, size("items"))
        pairs = exploded.select("item_a", explode(later_items).alias("item_b"))
        if self.long is None:
            return _count_frequent(pairs, min_count)

        short_counts = materialize(_count_frequent(pairs, 1))
        long_counts = _count_frequent(
            self._pairs_in_long_baskets(short_counts.drop("basket_count"), min_count), 1
        )
        pair_counts = (
            union_by_name(short_counts, long_counts)
            .groupBy("item_a", "item_b")
            .agg(F.sum("basket_count").alias("basket_count"))
        )
        return pair_counts.filter(col("basket_count") >= min_count)

    def _pairs_in_long_baskets(
        self, known_pairs: DataFrame, min_count: int
    ) -> DataFrame:
        """Return one row per occurrence of a candidate frequent pair in a long basket.

        A pair absent from short baskets must occur in ``min_count`` long ones, so new pairs are generated only
        from items that meet that threshold. All other candidates are looked up from ``known_pairs``.
        """
        frequent_items = _count_frequent(self.long.select("item"), min_count)
        joined = join_aggregate(self.long, frequent_items, ["item"], "left")
        flagged = materialize(
            joined.select("basket", "item", isnotnull("basket_count").alias("common"))
        )
        left_items = flagged.toDF("basket", "item_a", "common_a")
        right_items = flagged.toDF("basket", "item_b", "common_b")

        generated_pairs = salted_join(
            left_items.filter("common_a"), right_items.filter("common_b"), ["basket"]
        )
        matched_pairs = salted_join(known_pairs, left_items, ["item_a"]).join(
            right_items, ["basket", "item_b"]
        )
        candidates = union_by_name(
            generated_pairs.filter("item_a < item_b"),
            matched_pairs.filter("not (common_a and common_b)"),
        )
        return candidates.select("item_a", "item_b")

    def frequent_sets(self, min_count: int) -> DataFrame:
        """Return each sorted ``itemset`` found in at least ``min_count`` baskets, with its ``basket_count``.

        Infrequent items are pruned first. Each iteration then extends the itemsets by one item and materializes
        the occurrences of frequent itemsets as input to the next iteration.
        """
        frequent_items = materialize(
            self.item_counts().filter(col("basket_count") >= min_count)
        )
        basket_items = self.short.select("basket", explode("items").alias("item"))
        if self.long is not None:
            basket_items = union_by_name(basket_items, self.long)
        # At most (basket-item rows / min_count) items are frequent, which bounds the array size.
        pruned = basket_items.join(frequent_items, "item", "left_semi").groupBy(
            "basket"
        )
        baskets = materialize(
            pruned.agg(sort_array(collect_list("item")).alias("rest")).filter(
                size("rest") > 1
            )
        )

        levels = [frequent_items.select(array("item").alias("itemset"), "basket_count")]
        occurrences = _extend_itemsets(
            repartition_for_fanout(baskets, "basket").select(
                F.slice("rest", 1, 0).alias("itemset"), "rest"
            )
        )
        while not (
            level := materialize(
                _count_frequent(
                    _extend_itemsets(occurrences).select("itemset"), min_count
                )
            )
        ).isEmpty():
            levels.append(level)
            occurrences = materialize(
                _extend_itemsets(occurrences)
                .filter(size("rest") > 0)
                .join(level, "itemset", "left_semi")
            )
        return union_by_name(*levels)


def _count_frequent(df: DataFrame, min_count: int) -> DataFrame:
    counts = df.groupBy(*df.columns).agg(F.count("*").alias("basket_count"))
    return counts.filter(col("basket_count") >= min_count)


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Extend each ``itemset`` with each remaining item (``rest``) in its basket, one row per extension."""
    return occurrences.select(
        "itemset", "rest", posexplode("rest").alias("place", "item")
    ).select(
        array_append("itemset", col("item")).alias("itemset"),
        F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
    )
