"""Run NumPy and Arrow code inside Spark tasks on size-limited batches of text."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.llm.corpus import text_or_empty

Batches = Iterable[pa.RecordBatch]

# Working memory is a small multiple of this size or of the longest text, whichever is larger.
SLICE_BYTES = 2 << 20

_LIBRARY_ROOT = str(Path(__file__).resolve().parents[2])


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives slices of whole texts, with nulls as empty strings."""

    def compute_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[row_slice])
                for row_slice in _slice_by_bytes(texts, slice_bytes)
            ]
        )

    _add_library_to_worker_path(SparkSession.active())
    return arrow_udf(compute_in_slices, return_type)(text_or_empty())


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches with the given schema."""
    _add_library_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(
        func, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def split_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to limit the size of the ``text`` column in each."""
    for batch in batches:
        for row_slice in _slice_by_bytes(batch["text"], SLICE_BYTES):
            yield batch[row_slice]


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def _add_library_to_worker_path(spark: SparkSession) -> None:
    """Add the library root to ``PYTHONPATH`` for local workers. On a cluster, distribute the package as usual."""
    worker_env = spark.sparkContext.environment
    paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _LIBRARY_ROOT not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*paths, _LIBRARY_ROOT])
