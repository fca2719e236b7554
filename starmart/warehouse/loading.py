"""Load the star schema using write-audit-publish: write dimensions, write facts, validate, then publish."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, when

from starmart.functions.dates import AGE_BAND_STARTS
from starmart.plans.purchases import LAST_TRADING_DAY
from starmart.plans.sales_lines import get_staged_invoice_ids
from starmart.session import run_concurrently
from starmart.sources.blocks import fitting_block_size, with_block
from starmart.sources.store import Transaction, Store, Tables
from starmart.warehouse import dimensions
from starmart.warehouse.calendar import (
    FIRST_DAY,
    LAST_DAY,
    build_base_calendar,
    with_holidays,
)
from starmart.warehouse.dimensions import DRINK_CATEGORIES, ValidatedMembers
from starmart.warehouse.facts import (
    SALES_PARTITIONS,
    select_accepted_rows,
    select_rejected_rows,
    screened_rows,
)
from starmart.warehouse.integrity import report_overlong_values, require_integrity
from starmart.warehouse.keys import require_keys_kept, successors
from starmart.warehouse.model import (
    DIM_BRANCH,
    DIM_DATE,
    DIMENSIONS,
    FACT_SALES,
    FACTS,
    TABLES,
    YEAR_COLUMN,
    Table,
)


@dataclass(frozen=True)
class LoadSettings:
    """Load configuration: date dimension range, as-of date for ages, drink categories and age bands."""

    first_day: date = FIRST_DAY
    last_day: date = LAST_DAY
    as_of: date = LAST_TRADING_DAY
    categories: Sequence[str] = DRINK_CATEGORIES
    age_band_starts: Sequence[int] = AGE_BAND_STARTS


DEFAULT_SETTINGS = LoadSettings()


def build_dimension(
    spark: SparkSession,
    table: Table,
    staging: Tables,
    settings: LoadSettings,
    mark_holidays: bool,
) -> ValidatedMembers:
    """Build a dimension's keyed members and rejected rows, reading only the staging tables it needs."""

    def build_date_dimension() -> ValidatedMembers:
        calendar_df = build_base_calendar(spark, settings.first_day, settings.last_day)
        return ValidatedMembers(
            with_holidays(calendar_df, staging["holidays"])
            if mark_holidays
            else calendar_df
        )

    builders: dict[str, Callable[[], ValidatedMembers]] = {
        "dim_date": build_date_dimension,
        "dim_product": lambda: dimensions.dim_product(
            staging["products"], settings.categories
        ),
        "dim_customer": lambda: dimensions.dim_customer(
            dimensions.union_customers(staging), staging["regions"]
        ),
        "dim_employee": lambda: dimensions.dim_employee(
            staging["employees"], settings.as_of, settings.age_band_starts
        ),
        "dim_geography": lambda: dimensions.build_geography_dimension(
            staging["regions"]
        ),
        "dim_branch": lambda: dimensions.dim_branch(spark),
    }
    return builders[table.name]()


def resolve_load_scope(requested: Collection[Table]) -> tuple[list[Table], list[Table]]:
    """Return the dimensions and facts to load. Requesting a fact includes its dimensions, but not vice versa."""
    facts = [fact for fact in FACTS if fact in requested]
    tables_to_load = {
        *requested,
        *(dimension for fact in facts for dimension in fact.dimensions),
    }
    return [dimension for dimension in DIMENSIONS if dimension in tables_to_load], facts


def load_tables(
    staging: Tables,
    warehouse: Store,
    tables: Collection[Table] = TABLES,
    settings: LoadSettings = DEFAULT_SETTINGS,
    load_id: str | None = None,
) -> Tables:
    """Rebuild tables from staging, publish them atomically, and return the resulting warehouse snapshot.

    Existing members keep their surrogate keys and new members continue the sequence. If a member was deleted,
    its dimension is rekeyed. Facts outside the load are never rewritten, so a load that would change their keys fails.

    Readers see the previous load until every table is written and validated. Rerunning with the same
    ``load_id`` reuses the completed tables, and is a no-op if that load was already published.
    A stock-only load does not read staged holidays and preserves the existing holiday flags.
    """
    if load_id and warehouse.has_applied(load_id):
        return warehouse.snapshot()
    spark, (dimensions_to_load, facts_to_load) = warehouse.spark, resolve_load_scope(
        tables
    )
    reads_holidays = DIM_DATE in tables or FACT_SALES in tables

    with warehouse.change(load_id, resume=load_id is not None) as transaction:
        snapshot = transaction.before
        other_facts = [
            fact
            for fact in FACTS
            if fact.name in snapshot and fact not in facts_to_load
        ]

        def load_dimension(table: Table) -> None:
            if table.name not in transaction.resumed:
                validated = build_dimension(
                    spark, table, staging, settings, reads_holidays
                )
                if table.name in snapshot:
                    members_df = _merge_with_stored_members(
                        validated.members, snapshot[table.name], table, reads_holidays
                    )
                    validated = ValidatedMembers(members_df, validated.rejected)
                write_dimension(transaction, table, validated)
            require_keys_kept(snapshot, transaction, table, other_facts)

        def load_fact(table: Table) -> None:
            if table.name not in transaction.resumed:
                _write_fact(transaction, table, staging)
            require_integrity(transaction, [table])

        def validate_dimensions() -> None:
            require_integrity(transaction, dimensions_to_load)
            if any(table.advised_widths for table in dimensions_to_load):
                report_overlong_values(transaction)

        run_concurrently(spark, load_dimension, dimensions_to_load)
        run_concurrently(
            spark,
            call,
            [
                *(partial(load_fact, fact) for fact in facts_to_load),
                validate_dimensions,
            ],
        )
    return warehouse.snapshot()


def _merge_with_stored_members(
    members_df: DataFrame, stored_df: DataFrame, table: Table, has_holidays: bool
) -> DataFrame:
    """Carry stored surrogate keys or holidays over to the rebuilt members. Date and branch keys are deterministic."""
    if table == DIM_DATE and not has_holidays:
        holidays_df = stored_df.filter("is_holiday").selectExpr(
            "string(calendar_date) as holiday_date", "holiday_name"
        )
        return with_holidays(members_df, holidays_df)
    return (
        members_df
        if table in (DIM_DATE, DIM_BRANCH)
        else successors(members_df, stored_df, table)
    )


def write_dimension(
    transaction: Transaction, table: Table, validated: ValidatedMembers
) -> None:
    """Write the quarantine table, then the dimension, so a resumed load that finds the dimension has both."""
    if table.quarantine and table.quarantine not in transaction.resumed:
        transaction.replace(table.quarantine, validated.rejected)
    transaction.replace(table.name, validated.members)


def _write_fact(transaction: Transaction, fact: Table, staging: Tables) -> None:
    """Write the fact and quarantine tables in a single pass, rebalancing to limit the files per partition."""
    build_validated_rows = partial(screened_rows, fact, staging, transaction)
    if fact == FACT_SALES:
        tasks = [
            build_validated_rows,
            partial(fitting_block_size, get_staged_invoice_ids(staging)),
        ]
        validated_df = with_block(*run_concurrently(transaction.spark, call, tasks))
        partition_cols = SALES_PARTITIONS
    else:
        validated_df = build_validated_rows()
        partition_cols = (YEAR_COLUMN,)
    target_table = when(isnull("reason"), fact.name).otherwise(fact.quarantine)
    columns_by_table = {
        fact.name: select_accepted_rows(validated_df, fact).columns,
        fact.quarantine: select_rejected_rows(validated_df, fact).columns,
    }
    transaction.replace_several(
        validated_df.hint("rebalance", *partition_cols),
        target_table,
        columns_by_table,
        partition_cols,
    )
