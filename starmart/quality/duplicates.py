"""Entity resolution for customers who are registered under more than one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, posexplode

from starmart.functions.parsing import read_date
from starmart.functions.text import trim_to_null, normalize_name
from starmart.operators.components import connected_components
from starmart.operators.constraints import find_duplicate_keys
from starmart.operators.rows import union_by_name
from starmart.operators.similarity import find_similar_texts
from starmart.operators.skew import salted_join, with_group_totals
from starmart.operators.totals import min_of, row_count
from starmart.scratch import materialize
from starmart.sources.staging import read_staging
from starmart.warehouse.dimensions import union_customers


def _normalize_identities(customers: DataFrame) -> DataFrame:
    """Normalize and deduplicate the identifying attributes of each customer id."""
    normalized = customers.select(
        trim_to_null("customer_id").alias("customer_id"),
        normalize_name("full_name").alias("name"),
        read_date("birth_date").alias("birth_date"),
        trim_to_null("zip_code").alias("zip_code"),
    )
    return materialize(normalized.filter("customer_id is not null").distinct())


def find_similar_pairs(customers: DataFrame) -> DataFrame:
    """Find pairs of ids with the same postal code and birth date whose names are within edit distance 2.

    Names are matched first and ids joined afterwards, so a name shared by many ids is compared once.
    """
    blocking_keys = ["zip_code", "birth_date"]
    records = _normalize_identities(customers).dropna()
    duplicate_names = find_duplicate_keys(records, [*blocking_keys, "name"])
    exact_matches = duplicate_names.selectExpr(
        *blocking_keys, "name as text_a", "name as text_b", "0 as distance"
    )
    matches = materialize(
        union_by_name(find_similar_texts(records, blocking_keys, "name"), exact_matches)
    )

    left = records.selectExpr(
        *blocking_keys, "name as text_a", "customer_id as first_id"
    )
    right = records.selectExpr(
        *blocking_keys, "name as text_b", "customer_id as second_id"
    )
    return (
        salted_join(
            left.join(matches, [*blocking_keys, "text_a"]),
            right,
            [*blocking_keys, "text_b"],
        )
        .filter("first_id != second_id")
        .groupBy(
            least("first_id", "second_id").alias("customer_a"),
            greatest("first_id", "second_id").alias("customer_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Return each customer id with its cluster's minimum id (``master_id``) and size.

    Ids match if they share a name and either a birth date or a postal code, and clusters are the connected
    components of these matches. Each id gets an edge to the minimum id with the same match key rather than
    to every other one, so the edge count stays linear even for a common placeholder name.
    """
    records = _normalize_identities(customers)
    match_attribute = posexplode(
        array(col("birth_date").cast("string"), "zip_code")
    ).alias("kind", "clue")
    match_keys = (
        records.select("customer_id", "name", match_attribute).dropna().distinct()
    )
    edges = with_group_totals(
        match_keys, ["name", "kind", "clue"], least_id=min_of("customer_id")
    )
    components = materialize(
        connected_components(edges.select("customer_id", "least_id"))
    )
    clustered = with_group_totals(
        components, ["component"], master_id=min_of("node"), cluster_size=row_count()
    )
    return (
        records.select("customer_id")
        .distinct()
        .join(clustered, col("customer_id") == col("node"), "left")
        .selectExpr(
            "customer_id",
            "coalesce(master_id, customer_id) as master_id",
            "coalesce(cluster_size, 1) as cluster_size",
        )
    )


def similar_customers(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find customers who were registered twice under the same or slightly different names."""
    return find_similar_pairs(union_customers(read_staging(spark, staging_dir)))


def customer_identity_clusters(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Cluster the ids that belong to one person, using transitive matches across both customer files."""
    return cluster_identities(union_customers(read_staging(spark, staging_dir)))
