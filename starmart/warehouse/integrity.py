"""Integrity checks that validate stored tables against the model, before or after a load is published."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from starmart.functions.numbers import to_amount, sum_or_zero
from starmart.operators.constraints import (
    first_violation,
    find_duplicate_keys,
    find_unmatched_values,
)
from starmart.operators.lookups import UNKNOWN_KEY
from starmart.operators.rows import union_by_name, union_with_source
from starmart.sources.store import Transaction, Tables
from starmart.warehouse.model import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_GEOGRAPHY,
    DIMENSIONS,
    FACT_SALES,
    FACT_STOCK,
    FACTS,
    Table,
)

log = logging.getLogger(__name__)

OVERLONG_VALUES = "overlong_values"

_DIMENSIONS_WITH_UNKNOWN_MEMBER = {
    "employee": DIM_EMPLOYEE,
    "geography": DIM_GEOGRAPHY,
    "branch": DIM_BRANCH,
}

# Expected load check results for a valid warehouse. The other checks are informational.
EXPECTED_COUNTS = {
    "unknown_employee": 1,
    "unknown_geography": 1,
    "unknown_branch": 1,
    "repeated_sales_keys": 0,
    "repeated_stock_keys": 0,
    "orphan_keys": 0,
}


class IntegrityError(RuntimeError):
    """Tables violate the model's constraints and were therefore not published."""


def orphan_keys(warehouse: Tables, fact: Table) -> DataFrame:
    """Return foreign keys with no matching dimension member, as ``key_column``, ``value`` and ``row_count``."""
    fact_df = warehouse[fact.name]
    orphans = {
        dimension.key: find_unmatched_values(
            fact_df.select(dimension.key),
            warehouse[dimension.name].select(dimension.key),
        )
        for dimension in fact.dimensions
    }
    return union_with_source(orphans, "key_column")


def find_violations(warehouse: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return one row per ``table_name`` and ``problem``, with the number of violating rows as ``row_count``."""

    def find_table_violations(table: Table) -> DataFrame:
        duplicates_df = find_duplicate_keys(warehouse[table.name], table.primary_key)
        pk_violations_df = duplicates_df.select(
            lit("primary key is repeated").alias("problem"), "row_count"
        )
        return union_by_name(_find_row_violations(warehouse, table), pk_violations_df)

    return _sum_violations(
        {table.name: find_table_violations(table) for table in tables}
    )


def _find_row_violations(warehouse: Tables, table: Table) -> DataFrame:
    """Find column rule violations and orphan foreign keys in a single scan by joining to the dimensions.

    The customer dimension may be too large to broadcast, so customer keys are pre-aggregated and checked separately.
    """
    df = joined_df = warehouse[table.name]
    checks = [first_violation(table.rules)]
    orphan_dfs = []
    for dimension in table.dimensions:
        key = dimension.key
        dim_keys_df = warehouse[dimension.name].select(dimension.key)
        message = lit(f"{key} has no member")
        if dimension == DIM_CUSTOMER:
            orphan_dfs.append(
                find_unmatched_values(df.select(key), dim_keys_df).select(
                    message.alias("problem"), "row_count"
                )
            )
        else:
            joined_df = joined_df.join(
                dim_keys_df.withColumn(f"has_{key}", lit(True)), key, "left"
            )
            checks.append(when(isnotnull(key) & isnull(f"has_{key}"), message))
    violations_df = joined_df.filter(coalesce(*checks).isNotNull()).select(
        explode(array(*checks)).alias("problem")
    )
    return union_by_name(
        violations_df.dropna().withColumn("row_count", lit(1)), *orphan_dfs
    )


def _sum_violations(violations_by_table: Mapping[str, DataFrame]) -> DataFrame:
    violations_df = union_with_source(violations_by_table, "table_name")
    return violations_df.groupBy("table_name", "problem").agg(
        F.sum("row_count").alias("row_count")
    )


def _raise_on_violations(violations_df: DataFrame) -> None:
    if violations := sorted(violations_df.collect()):
        raise IntegrityError(
            "; ".join(
                f"{table}: {problem} in {count} rows"
                for table, problem, count in violations
            )
        )


def require_integrity(warehouse: Tables, tables: Sequence[Table]) -> None:
    """Raise :class:`IntegrityError` if any key, not-null or length constraint is violated."""
    if tables:
        _raise_on_violations(find_violations(warehouse, tables))


def require_referential_integrity(warehouse: Tables, facts: Sequence[Table]) -> None:
    """Validate unchanged fact tables like :func:`require_integrity`, skipping the primary key uniqueness check."""
    if facts:
        _raise_on_violations(
            _sum_violations(
                {fact.name: _find_row_violations(warehouse, fact) for fact in facts}
            )
        )


def report_overlong_values(transaction: Transaction) -> None:
    """Warn about values over an advisory length limit and write them to ``overlong_values``, created on first use."""
    overlong_dfs = [
        transaction[table.name]
        .filter(rule.is_too_long())
        .select(
            lit(table.name), lit(rule.name), col(table.key).cast("bigint"), rule.name
        )
        .toDF("table_name", "column_name", "member_sk", "value")
        for table in DIMENSIONS
        for rule in table.advised_widths
        if table.name in transaction
    ]
    count = union_by_name(*overlong_dfs).count() if overlong_dfs else 0
    if count:
        log.warning("%d values are longer than advised; see %s", count, OVERLONG_VALUES)
    if (
        count or OVERLONG_VALUES in transaction
    ) and OVERLONG_VALUES not in transaction.resumed:
        transaction.replace(OVERLONG_VALUES, union_by_name(*overlong_dfs))


def get_failed_checks(observed: Mapping[str, int]) -> list[str]:
    """Return the names of the :func:`load_checks` results that differ from their expected counts."""
    return [
        name for name, expected in EXPECTED_COUNTS.items() if observed[name] != expected
    ]


def table_sizes(warehouse: Tables, tables: Sequence[Table]) -> DataFrame:
    """Return each table's ``row_count`` and, for fact tables, the number of quarantined rows as ``rejected_count``."""

    def count_rows(table: Table) -> DataFrame:
        df = warehouse[table.name].select(lit(True).alias("stored"))
        rejected_count = lit(None).cast("bigint")
        if table in FACTS:
            df = union_by_name(
                df, warehouse[table.quarantine].select(lit(False).alias("stored"))
            )
            rejected_count = count_if(~col("stored"))
        return df.agg(
            count_if("stored").alias("row_count"),
            rejected_count.alias("rejected_count"),
        )

    return union_with_source(
        {table.name: count_rows(table) for table in tables}, "table_name"
    )


def unknown_members(warehouse: Tables) -> DataFrame:
    """Return each unknown member (key -1) with its ``natural_key``, sales row count and attributed revenue."""
    natural_keys = {
        DIM_EMPLOYEE: "employee_id",
        DIM_GEOGRAPHY: "region",
        DIM_BRANCH: "branch_id",
    }
    members_df = union_by_name(
        *(
            warehouse[table.name]
            .filter(col(table.key) == UNKNOWN_KEY)
            .select(
                lit(table.name).alias("table_name"),
                col(column).cast("string").alias("natural_key"),
            )
            for table, column in natural_keys.items()
        )
    )
    unknown_dimensions = array(
        *(when(col(table.key) == UNKNOWN_KEY, table.name) for table in natural_keys)
    )
    sales_totals_df = (
        warehouse[FACT_SALES.name]
        .select(explode(unknown_dimensions).alias("table_name"), "gross_amount")
        .groupBy("table_name")
        .agg(
            F.count("*").alias("sales_rows"),
            to_amount(F.sum("gross_amount")).alias("gross_amount"),
        )
    )
    return members_df.join(sales_totals_df, "table_name", "left").fillna(0)


def load_checks(warehouse: Tables) -> DataFrame:
    """Compute the post-load validation counts, as ``check_name`` and ``observed``."""

    def aggregate_checks(df: DataFrame, **checks: Column) -> DataFrame:
        counts_df = df.agg(*(count.alias(name) for name, count in checks.items()))
        return counts_df.unpivot([], list(checks), "check_name", "observed")

    def count_unknown(dimension: Table) -> Column:
        return count_if(col(dimension.key) == UNKNOWN_KEY)

    sales_df = warehouse[FACT_SALES.name]
    stock_df = warehouse[FACT_STOCK.name]
    row_count = F.count("*")
    dimensions = _DIMENSIONS_WITH_UNKNOWN_MEMBER.items()
    return union_by_name(
        *(
            aggregate_checks(
                warehouse[table.name], **{f"unknown_{name}": count_unknown(table)}
            )
            for name, table in dimensions
        ),
        aggregate_checks(
            find_duplicate_keys(sales_df, FACT_SALES.primary_key),
            repeated_sales_keys=row_count,
        ),
        aggregate_checks(
            find_duplicate_keys(stock_df, FACT_STOCK.primary_key),
            repeated_stock_keys=row_count,
        ),
        aggregate_checks(
            union_by_name(*(orphan_keys(warehouse, fact) for fact in FACTS)),
            orphan_keys=sum_or_zero("row_count"),
        ),
        aggregate_checks(
            sales_df,
            sales_rows=row_count,
            **{
                f"sales_without_{name}": count_unknown(table)
                for name, table in dimensions
            },
        ),
        aggregate_checks(stock_df, stock_rows=row_count),
    )
