"""Derive product capacity from the packaging description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    map_from_arrays,
    trim,
    try_element_at,
    upper,
)

from starmart.functions import ColumnOrName
from starmart.functions.parsing import read_integer, parse_strict

# Capacity in millilitres of each packaging type that the distributor sells.
PACKAGING_ML = {
    "1 LITER": 1000,
    "2 LITER": 2000,
    "670 CM3": 670,
    "330 CM3 CAN": 330,
    "500 CM3 CAN": 500,
}


def capacity_ml(packaging: ColumnOrName) -> Column:
    """Look up millilitres per unit, ignoring case and surrounding spaces; 0 for unknown packaging."""
    capacity_map = map_from_arrays(
        lit(list(PACKAGING_ML)), lit(list(PACKAGING_ML.values()))
    )
    return coalesce(try_element_at(capacity_map, upper(trim(packaging))), lit(0))


def get_product_capacity(products: DataFrame) -> DataFrame:
    """Return ``product_id`` and ``capacity_ml`` for every catalogue row. An unparseable code fails the job."""
    return products.select(
        parse_strict(read_integer, "product_code").alias("product_id"),
        capacity_ml("packaging").alias("capacity_ml"),
    )
